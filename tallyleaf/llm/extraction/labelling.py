"""Jointly label a page's blocks as content or boilerplate using a graph cut.

A logistic classifier gives each block its log-odds of being content, which is the difference
between its two unary costs. Blocks that are close on the page and in the DOM incur a pairwise
penalty if their labels differ. The minimum-cost labelling is a minimum cut (Greig, Porteous and
Seheult, 1989).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

from tallyleaf.llm.extraction.blocks import Block, Page
from tallyleaf.llm.extraction.max_flow import min_cut_source_side
from tallyleaf.llm.extraction.outline import BlockLocation, Zone, locate_blocks

_PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
_SENTENCE_ENDS = tuple('.!?…。"”')
_UNITS_PER_NAT = 100


@dataclass(frozen=True)
class CutCosts:
    """Classifier weights and the label boundary penalty, all in log-odds.

    ``outside_core`` penalises unmarked blocks outside the article range. ``outside_content``
    penalises unmarked blocks according to how much prose is marked as content elsewhere.
    ``insert`` penalises bare ``div`` text with a link on a page written in paragraphs.

    ``boundary`` is the penalty between adjacent siblings. It halves with each intervening block,
    up to ``reach``, and with each extra step in the DOM. It is scaled by ``unlike`` between prose
    and non-prose tags.
    """

    bias: float = -3.2
    log_words: float = 1.0
    sentence_end: float = 0.5
    prose_tag: float = 1.2
    title: float = 3.5
    link_share: float = -6.0
    insert: float = -7.0
    in_content: float = 3.5
    in_core: float = 1.0
    outside_core: float = -3.5
    outside_content: float = -4.0
    in_header_or_form: float = -5.0
    in_boilerplate: float = -14.0
    boundary: float = 2.0
    reach: int = 2
    unlike: float = 0.25


def content_blocks(page: Page, costs: CutCosts) -> list[Block]:
    """Return the blocks on the content side of the minimum cut."""
    gains = [round(odds * _UNITS_PER_NAT) for odds in log_odds(page, costs)]
    return list(
        compress(
            page.blocks,
            min_cut_source_side(gains, _smoothness_edges(page.blocks, costs)),
        )
    )


def log_odds(page: Page, costs: CutCosts) -> list[float]:
    """Return each block's log-odds of being content, ignoring its neighbours' labels."""
    located = list(zip(page.blocks, locate_blocks(page), strict=True))
    zone_weights = {
        Zone.UNMARKED: costs.outside_content * _marked_content_ratio(located),
        Zone.CONTENT: costs.in_content,
        Zone.HEADER_OR_FORM: costs.in_header_or_form,
        Zone.BOILERPLATE: costs.in_boilerplate,
    }
    uses_paragraphs = _is_written_in_paragraphs(
        [block for block, loc in located if loc.in_core]
    )
    return [
        costs.bias
        + costs.log_words * math.log1p(min(_estimate_word_count(block.text), 200))
        + costs.sentence_end * block.text.endswith(_SENTENCE_ENDS)
        + costs.prose_tag * (block.tag in _PROSE_TAGS)
        + costs.title * (block.tag == "h1")
        + costs.link_share * block.link_share
        + costs.insert
        * (uses_paragraphs and block.tag == "div" and block.link_share > 0.05)
        + zone_weights[loc.zone]
        + costs.in_core * loc.in_core
        + costs.outside_core * (not loc.in_core and loc.zone is not Zone.CONTENT)
        for block, loc in located
    ]


def _estimate_word_count(text: str) -> float:
    """Count words, falling back to a length-based estimate for scripts without spaces."""
    return max(text.count(" ") + 1, len(text) / 8)


def _is_written_in_paragraphs(blocks: Sequence[Block]) -> bool:
    p_prose, div_prose = (
        sum(b.prose for b in blocks if b.tag == tag) for tag in ("p", "div")
    )
    return p_prose > div_prose


def _marked_content_ratio(located: Sequence[tuple[Block, BlockLocation]]) -> float:
    """Return the square root of the ratio of content-zone prose to unmarked prose, capped at 1."""
    marked, unmarked = (
        sum(block.prose for block, loc in located if loc.zone is zone)
        for zone in (Zone.CONTENT, Zone.UNMARKED)
    )
    return min(marked / max(unmarked, 1), 1) ** 0.5


def _smoothness_edges(
    blocks: Sequence[Block], costs: CutCosts
) -> Iterator[tuple[int, int, int]]:
    for second in range(1, len(blocks)):
        distance = 2
        for gap in range(min(costs.reach, second)):
            distance = max(distance, blocks[second - gap].distance)
            first = second - gap - 1
            cost = costs.boundary * 0.5 ** (gap + distance - 2)
            if (blocks[first].tag in _PROSE_TAGS) != (
                blocks[second].tag in _PROSE_TAGS
            ):
                cost *= costs.unlike
            yield first, second, round(cost * _UNITS_PER_NAT)
