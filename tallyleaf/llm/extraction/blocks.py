"""Parse HTML into visible text blocks and their containing elements."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Tag names, grouped by their role in the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes"
_CLOSED_BY_SIBLING = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | ({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """An HTML element. ``names`` holds its class, id, role and itemprop values.

    ``parent`` and ``block`` (the nearest block-level ancestor or self) are indices into the page's
    element list. ``depth`` is the number of block-level elements on the path from the root.
    """

    tag: str
    names: str
    parent: int
    block: int
    depth: int
    in_link: bool
    hidden: bool


class Block(NamedTuple):
    """Text between block-level tags. ``home`` indexes the element with its longest text node.

    ``distance`` is the DOM tree distance from the previous block. ``has_lead_in`` is true if the
    text starts in an element other than ``home``, such as a name in bold.
    """

    text: str
    tag: str
    home: int
    link_share: float
    distance: int
    has_lead_in: bool

    @property
    def prose(self) -> float:
        """Number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class Page(NamedTuple):
    """Elements and blocks in document order. The first element is a synthetic root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string as HTML in linear time, tolerating unclosed and unmatched tags."""
    parser = _PageParser()
    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.read(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.read(html[position:])
    parser.end_block()
    return Page(parser.elements, parser.blocks)


class _PageParser:
    def __init__(self) -> None:
        self.elements = [Element("", "", 0, 0, 0, False, False)]
        self.blocks: list[Block] = []
        self._current = 0
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, int]] = []
        self._last_depth = self._shared_depth = 0

    def read(self, text: str) -> None:
        if not self.elements[self._current].hidden:
            self._parts.append((_decode_entities(text), self._current))

    def open(self, tag: str, attributes: str) -> None:
        elements = self.elements
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br" and elements[elements[self._current].block].tag == "p":
                self.close("p")
        while elements[self._current].tag in _CLOSED_BY_SIBLING.get(tag, ()):
            self.close(elements[self._current].tag)
        is_self_closing = tag in _IGNORED_TAGS and attributes.endswith("/")
        if tag not in _VOID_TAGS and not is_self_closing:
            elements.append(self._child(tag, attributes))
            self._current = len(elements) - 1
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            closed = self.elements[self._current]
            self._open[closed.tag] -= 1
            self._current = closed.parent
        self._shared_depth = min(self._shared_depth, self.elements[self._current].depth)

    def end_block(self) -> None:
        if not self._parts:
            return
        parts, self._parts, elements = self._parts, [], self.elements
        text = " ".join("".join(part for part, _ in parts).split())
        if not text:
            return
        _, primary_idx = max(parts, key=lambda part: len(part[0].strip()))
        link_chars = sum(
            len(part.strip())
            for part, element_idx in parts
            if elements[element_idx].in_link
        )
        container = elements[elements[primary_idx].block]
        distance = (
            self._last_depth
            + container.depth
            - 2 * min(self._shared_depth, container.depth)
        )
        first_idx = next(element_idx for part, element_idx in parts if part.strip())
        link_density = min(link_chars / len(text), 1.0)
        self.blocks.append(
            Block(
                text,
                container.tag,
                primary_idx,
                link_density,
                distance,
                first_idx != primary_idx,
            )
        )
        self._last_depth = self._shared_depth = container.depth

    def _child(self, tag: str, attributes: str) -> Element:
        parent = self.elements[self._current]
        is_block = tag in _BLOCK_TAGS
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        return Element(
            tag,
            " ".join(
                [
                    attr_map[key]
                    for key in ("class", "id", "role", "itemprop")
                    if key in attr_map
                ]
            ),
            self._current,
            len(self.elements) if is_block else parent.block,
            parent.depth + is_block,
            parent.in_link or (tag == "a" and "href" in attr_map),
            parent.hidden
            or tag in _IGNORED_TAGS
            or (bool(attr_map) and _is_hidden(attr_map)),
        )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing decimal references of 100 or more digits with U+FFFD."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text


def _is_hidden(attr_map: dict[str, str]) -> bool:
    hidden_by_style = (
        _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")) is not None
    )
    return (
        hidden_by_style or "hidden" in attr_map or attr_map.get("aria-hidden") == "true"
    )
