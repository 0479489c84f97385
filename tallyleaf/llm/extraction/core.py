"""Locate a page's article from its DOM structure rather than its class and id names."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

from tallyleaf.llm.extraction.blocks import Block, Page

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_POST_TAGS = frozenset("article div li section".split())
_BYLINE_CHARS = 60
_POST_BLOCKS = 6

# Total weight of a comment thread, split evenly across its posts. Other blocks have weight 1.
_THREAD_WEIGHT = 0.2

# Weights for propagating a block's prose score to its parent and grandparent elements.
_ANCESTOR_WEIGHTS = (1.0, 0.6)


def find_article_range(page: Page, eligible: Sequence[bool]) -> range:
    """Return the block range most likely to hold the article, scoring only ``eligible`` blocks.

    Prefers the smallest element with an ``h1`` and enough prose, and falls back to the element
    with the highest prose score. User posts are down-weighted, and trailing threads are trimmed.
    """
    ranges = _element_block_ranges(page)
    weights = _post_weights(page, ranges)
    prose = [
        block.prose * weights[i] * eligible[i] for i, block in enumerate(page.blocks)
    ]
    scores = _accumulate_prose_scores(page, prose)
    best_index = scores.index(max(scores))
    prefix_sums = [0, *accumulate(prose)]
    h1_ranges = _main_heading_ranges(page, ranges, prefix_sums, scores[best_index] / 2)
    core = max(
        h1_ranges, key=lambda r: _range_sum(prefix_sums, r), default=ranges[best_index]
    )
    prose_indices = [i for i in core if weights[i] >= _THREAD_WEIGHT and prose[i]]
    last = max(
        (i for i in prose_indices if page.blocks[i].tag not in _HEADINGS),
        default=core.stop,
    )
    ends_in_thread = any(
        weight < _THREAD_WEIGHT for weight in weights[last : core.stop]
    )
    return range(core.start, last + 1) if ends_in_thread else core


def _element_block_ranges(page: Page) -> list[range]:
    """Return the range of block indices contained in each element."""
    starts = [len(page.blocks)] * len(page.elements)
    stops = [0] * len(page.elements)
    for i, block in enumerate(page.blocks):
        starts[block.home], stops[block.home] = min(starts[block.home], i), i + 1
    for index in range(len(page.elements) - 1, 0, -1):
        parent = page.elements[index].parent
        starts[parent] = min(starts[parent], starts[index])
        stops[parent] = max(stops[parent], stops[index])
    return list(map(range, starts, stops))


def _post_weights(page: Page, ranges: Sequence[range]) -> list[float]:
    """Return each block's weight: 1 by default, lower in user posts as the thread grows."""
    posts = [
        (element.parent, block_range)
        for element, block_range in zip(page.elements, ranges, strict=True)
        if element.tag in _POST_TAGS
        and 0 < len(block_range) <= _POST_BLOCKS
        and _looks_like_post(page.blocks[block_range.start : block_range.stop])
    ]
    thread_sizes = Counter(parent for parent, _ in posts)
    weights = [1.0] * len(page.blocks)
    for parent, block_range in posts:
        for i in block_range:
            weights[i] = min(weights[i], _THREAD_WEIGHT / thread_sizes[parent])
    return weights


def _looks_like_post(blocks: Sequence[Block]) -> bool:
    """Return whether the blocks have no heading and start with a standalone or inline byline."""
    first, *others = blocks
    on_own_line = len(first.text) <= _BYLINE_CHARS and any(
        block.prose for block in others
    )
    has_byline = on_own_line or (first.has_lead_in and first.tag != "li")
    return has_byline and not any(block.tag in _HEADINGS for block in blocks)


def _accumulate_prose_scores(page: Page, prose: Sequence[float]) -> list[float]:
    elements = page.elements
    scores = [0.0] * len(page.elements)
    for block, block_score in zip(page.blocks, prose, strict=True):
        container = elements[block.home].block
        if block.tag in ("div", "td"):
            scores[container] += block_score
        for weight in _ANCESTOR_WEIGHTS:
            if container:
                container = elements[elements[container].parent].block
                scores[container] += weight * block_score
    return scores


def _main_heading_ranges(
    page: Page,
    ranges: Sequence[range],
    prose_prefix_sums: Sequence[float],
    min_prose: float,
) -> Iterator[range]:
    """Yield the range of each ``h1``'s smallest container with multiple blocks and ``min_prose``.

    Skips site-wide headings, whose container is the whole page or holds most navigation links.
    """
    containers = [0]
    for index, block_range in enumerate(ranges[1:], 1):
        qualifies = (
            len(block_range) > 1
            and _range_sum(prose_prefix_sums, block_range) >= min_prose
        )
        containers.append(
            index if qualifies else containers[page.elements[index].parent]
        )
    link_prefix_sums = [0, *accumulate(block.link_share > 0.8 for block in page.blocks)]
    for index in sorted(
        {containers[block.home] for block in page.blocks if block.tag == "h1"}
    ):
        has_navigation = (
            2 * _range_sum(link_prefix_sums, ranges[index]) > link_prefix_sums[-1]
        )
        if page.elements[index].tag not in ("", "html", "body") and not has_navigation:
            yield ranges[index]


def _range_sum(prefix_sums: Sequence[float], block_range: range) -> float:
    return prefix_sums[block_range.stop] - prefix_sums[block_range.start]
