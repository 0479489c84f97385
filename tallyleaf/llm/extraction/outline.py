"""Derive each block's zone and article membership from the page structure."""

import re
from enum import Enum, auto
from typing import NamedTuple

from tallyleaf.llm.extraction.blocks import Element, Page
from tallyleaf.llm.extraction.core import find_article_range

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Words that site authors commonly use in class, id and role attributes.
_CONTENT_WORDS = frozenset(
    "article articlebody content entry main post prose story".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion foot footer gdpr legal login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_STATE_WORDS = frozenset("category has is no tag with without".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Zone(Enum):
    """The page region indicated by the markup of a block's ancestors."""

    UNMARKED = auto()
    CONTENT = auto()
    HEADER_OR_FORM = auto()
    BOILERPLATE = auto()


class BlockLocation(NamedTuple):
    """A block's zone and whether it is inside the detected article range."""

    zone: Zone
    in_core: bool


def locate_blocks(page: Page) -> list[BlockLocation]:
    """Compute each block's location in a few passes over the elements."""
    elements = page.elements
    wrappers = _find_content_wrappers(page)
    zones = [Zone.UNMARKED]
    for index, element in enumerate(elements[1:], 1):
        zone = _classify_zone(zones[element.parent], element)
        is_mislabelled = index in wrappers and zone is not Zone.CONTENT
        zones.append(zones[element.parent] if is_mislabelled else zone)
    core = find_article_range(
        page, [zones[block.home] is not Zone.BOILERPLATE for block in page.blocks]
    )
    return [
        BlockLocation(zones[block.home], i in core)
        for i, block in enumerate(page.blocks)
    ]


def _find_content_wrappers(page: Page) -> set[int]:
    """Find non-header elements with an ``h1`` and most of the prose, regardless of class or id."""
    prose, with_h1 = [0.0] * len(page.elements), set()
    for block in page.blocks:
        prose[block.home] += block.prose
        if block.tag == "h1":
            with_h1.add(block.home)
    for index in range(len(prose) - 1, 0, -1):
        parent = page.elements[index].parent
        prose[parent] += prose[index]
        if index in with_h1:
            with_h1.add(parent)
    return {
        i
        for i in with_h1
        if 2 * prose[i] > prose[0] and page.elements[i].tag != "header"
    }


def _classify_zone(parent_zone: Zone, element: Element) -> Zone:
    """Return an element's zone.

    Descendants inherit the boilerplate zone, except ``<main>``, which some sites nest inside it.
    """
    tag = element.tag
    tokens = (
        _semantic_name_tokens(element.names)
        if element.names and tag not in ("html", "body")
        else set()
    )
    if tag == "main":
        return Zone.CONTENT
    if (
        parent_zone is Zone.BOILERPLATE
        or tag in _BOILERPLATE_TAGS
        or tokens & _BOILERPLATE_WORDS
    ):
        return Zone.BOILERPLATE
    if tag == "form":
        return Zone.BOILERPLATE if parent_zone is Zone.CONTENT else Zone.HEADER_OR_FORM
    if tag == "header" or "header" in tokens:
        return parent_zone if parent_zone is Zone.CONTENT else Zone.HEADER_OR_FORM
    if tag == "article" or (tokens & _CONTENT_WORDS and parent_zone is Zone.UNMARKED):
        return Zone.CONTENT
    return parent_zone


def _semantic_name_tokens(names: str) -> set[str]:
    """Tokenise class, id and role names, skipping state modifiers such as ``has-sidebar``."""
    tokenised = (
        [part.lower() for part in _NAME_PART.findall(name)] for name in names.split()
    )
    return {
        token
        for parts in tokenised
        if _STATE_WORDS.isdisjoint(parts)
        for token in parts
    }
