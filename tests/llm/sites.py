"""Synthetic web pages in varied layouts, each paired with its expected article text."""

import random

from tests.llm.corpus import prose

STYLES = ("semantic", "named", "unnamed", "table")

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "story": "article",
    "comments": "section",
}


class PageGenerator:
    """Generates one random page. Only the first two ``STYLES`` expose section roles in markup."""

    def __init__(self, style: str, seed: int):
        self._style = style
        self._draw = random.Random(seed)
        self._blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        """Return the page HTML and the expected article text."""
        notice = self._part("notice", f"<p>{self._text(10, 30)}</p><button>OK</button>")
        header = self._part(
            "header", f"<a href=/>{self._label()}</a><p>{self._label()}</p>"
        )
        top = self._maybe(notice) + header + self._part("menu", self._links())
        teaser = self._maybe(f"<p>{self._text(10, 40)}</p>")
        sidebar = self._part(
            "sidebar", f"<h3>{self._label()}</h3>{teaser}{self._links()}"
        )
        main = (
            self._maybe(self._advert()) + self._story() + self._maybe(self._comments())
        )
        columns = self._draw.sample([sidebar, main], 2)
        if self._style == "table":
            middle = "<table><tr><td>{}<td>{}</table>".format(*columns)
        else:
            middle = "<div>{}{}</div>".format(*columns)
        form = f"<form><p>{self._text(8, 25)}</p><input><button>Go</button></form>"
        footer = self._part(
            "footer", f"<p>&copy; {self._text(5, 30)}</p>{self._links()}"
        )
        return f"<body>{top}{middle}{self._maybe(form)}{footer}</body>", "\n".join(
            self._blocks
        )

    def _story(self) -> str:
        title = self._block("h1", self._label())
        sections = [
            self._section(i > 0) for i in range(self._draw.choice([1, 1, 2, 4]))
        ]
        layout = self._draw.choice(["flat", "flat", "body", "sections"])
        body = "".join(
            f"<div>{section}</div>" if layout == "sections" else section
            for section in sections
        )
        return self._part(
            "story", title + (f"<div>{body}</div>" if layout == "body" else body)
        )

    def _section(self, has_heading: bool) -> str:
        parts = [self._block("h2", self._label())] if has_heading else []
        parts.append(self._block("p", self._text(12, 90)))
        kinds = ["p", "p", "short", "linked", "list", "quote", "advert"]
        for kind in self._draw.choices(kinds, k=self._draw.randrange(4)):
            if kind == "list":
                parts += [
                    "<ul>",
                    *(self._block("li", self._label()) for _ in range(3)),
                    "</ul>",
                ]
            elif kind == "quote":
                parts += [
                    "<blockquote>",
                    self._block("p", self._text(8, 40)),
                    "</blockquote>",
                ]
            elif kind == "linked":
                before = self._text(4, 20)
                link = self._label()
                after = self._text(4, 20)
                self._blocks.append(f"{before} {link} {after}")
                parts.append(f"<p>{before} <a href=/more>{link}</a> {after}</p>")
            elif kind == "advert":
                parts.append(self._advert())
            else:
                text = self._text(2, 6) if kind == "short" else self._text(12, 90)
                parts.append(self._block("p", text))
        return "".join(parts)

    def _comments(self) -> str:
        template = self._draw.choice(
            [
                "<b>{}</b><p>{}</p>",
                "<a href=/user>{}</a><p>{}</p><a href=#>Reply</a>",
                "<div>{}</div><div>{}</div>",
                "<p><b>{}</b>: {}</p>",
            ]
        )
        bodies = (template.format(self._label(), self._text(8, 80)) for _ in range(8))
        posts = [self._part("comment", body) for body in bodies][
            : self._draw.randint(1, 8)
        ]
        return self._part(
            "comments", self._maybe(f"<h3>{self._label()}</h3>") + "".join(posts)
        )

    def _advert(self) -> str:
        return self._part(
            "advert", f"{self._text(3, 14)} <a href=/buy>{self._label()}</a>"
        )

    def _links(self) -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href=/{n}>{self._label()}</a>" for n in range(5))
            + "</ul>"
        )

    def _part(self, role: str, inner_html: str) -> str:
        tag = _SEMANTIC_TAGS.get(role, "div") if self._style == "semantic" else "div"
        css_class = role if self._style in STYLES[:2] else f"x{len(role)}{ord(role[0])}"
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _block(self, tag: str, text: str) -> str:
        self._blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _maybe(self, markup: str) -> str:
        return markup * (self._draw.random() < 0.6)

    def _label(self) -> str:
        return self._text(1, 5).replace(".", "")

    def _text(self, min_words: int, max_words: int) -> str:
        text = prose(
            self._draw.getrandbits(32), self._draw.randint(min_words, max_words)
        )
        return text.rstrip(".") + "."
