import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyleaf.llm import jobs
from tallyleaf.llm.extraction import CutCosts, extract_main_text
from tallyleaf.llm.extraction.blocks import parse_page
from tallyleaf.llm.extraction.labelling import content_blocks, log_odds
from tallyleaf.llm.extraction.max_flow import min_cut_source_side
from tallyleaf.runtime import create_small_df
from tallyleaf.sources.tables import read_table
from tests.llm.corpus import sort_rows, prose, collect_sorted_tuples
from tests.llm.sites import PageGenerator

FIRST, SECOND, NOISE = (prose(seed, 40) + " end." for seed in range(3))
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}<p>Yes.<h2>More</h2><p>{SECOND}</p>"


def get_main_text(page: str) -> str:
    return "\n".join(
        block.text for block in content_blocks(parse_page(page), CutCosts())
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_smallest_optimal_source_set(gains, edges):
    def objective(labels):
        cut_cost = sum(capacity for a, b, capacity in edges if labels[a] != labels[b])
        return sum(itertools.compress(gains, labels)) - cut_cost, -sum(labels)

    best_labels = max(itertools.product([False, True], repeat=7), key=objective)
    assert min_cut_source_side(gains, edges) == list(best_labels)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1><p>{NOISE}</header><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main>"
        f"<aside><p>{NOISE}</aside><footer>{NOISE}</footer>",
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>© 2020 Someone</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><a href=x>{NOISE}</a></table>",
        f'<div class="cookie-bar"><p>{NOISE}</div><div id=mainContent class="has-sidebar">{ARTICLE_HTML}'
        f'</div><section id="comments"><article><p>{NOISE}</article></section>',
        f"<article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad>{NOISE}</div><h2>')}"
        f"<form><p>{NOISE}<button>Go</button></form><p hidden>{NOISE}</article><div>{NOISE}</div>",
        f"<title>{NOISE}</title><script>a='<p>{NOISE}</p>'</script><!-- <p>{NOISE} -->"
        f"<form><article>{ARTICLE_HTML}<svg/><style>p{{}}</style></span></article></form>",
        f"<article>{ARTICLE_HTML.replace('<h1>A title</h1>', '<header><h1>A title</h1></header>')}",
        f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar>{MENU_HTML}</div></div>",
        f"<div class=x1><p>{NOISE}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>"
        + f"<div><b>A reader</b><p>{NOISE}</p></div>" * 2,
        f"<div>{ARTICLE_HTML}<div>"
        + f"<div><a href=u>A reader</a><p>{NOISE}</p></div>" * 30,
        f"<div><div><h1>Site</h1>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{NOISE}</p>{MENU_HTML}</div>",
    ],
    ids="semantic plain table named interrupted unread headed wrapped unnamed thread logo".split(),
)
def test_extracts_article_across_layouts(page):
    assert get_main_text(page) == f"A title\n{FIRST}\nYes.\nMore\n{SECOND}"


@pytest.mark.parametrize(
    ("style", "share"),
    [("semantic", 1), ("named", 1), ("unnamed", 0.95), ("table", 0.95)],
)
def test_exact_match_rate_on_generated_pages(style, share):
    samples = [PageGenerator(style, seed).page() for seed in range(1000, 1300)]
    assert sum(
        get_main_text(page) == article for page, article in samples
    ) >= share * len(samples)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<div> </div> <h1> </h1> <p> <li> <b> </b> <nav> x".split())
    )
)
def test_arbitrary_markup_yields_subset_of_parsed_blocks(fragments):
    page = parse_page("".join(fragments))
    assert set(content_blocks(page, CutCosts())) <= set(page.blocks)


def test_retains_low_scoring_block_between_content_blocks():
    assert log_odds(parse_page(ARTICLE_HTML), CutCosts())[3] < 0
    assert get_main_text(ARTICLE_HTML).split("\n")[3] == "More"


def test_decodes_html_entities_and_normalises_whitespace():
    page = "<main><p title='a>b'> 1 < 2 &amp;amp; <b>bo</b>ld\n\t&#x1F600;&eacute; &lt;p&gt;<br>x"
    assert get_main_text(page) == "1 < 2 &amp; bold 😀é <p>\nx"


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<a href='", "<!--", "<script", "<", "<p><b>x"]
)
def test_handles_large_malformed_pages(piece):
    assert get_main_text(f"<article>{FIRST}</article>" + piece * 30_000).startswith(
        FIRST
    )


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + f"<p>{FIRST}" * 5000
    rows = [
        (1, None, "old"),
        (None, "", None),
        *[(2, f"<p>{FIRST}", "")] * 2,
        (3, long_html, ""),
    ]
    rows.append((4, "<article><p>&#" + "9" * 5000 + ";", ""))
    pages = create_small_df(spark, rows, "page_id long, html string, text string")
    expected = [
        (1, ""),
        (None, ""),
        (2, FIRST),
        (2, FIRST),
        (3, "\n".join([FIRST] * 5000)),
    ]
    expected.append((4, "\ufffd"))
    assert collect_sorted_tuples(
        extract_main_text(pages), "page_id", "text"
    ) == sort_rows(expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extraction_job_returns_article_element_text(spark, medium_dir):
    expected = []
    for page in read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, text, len(text)))
    actual = collect_sorted_tuples(
        jobs.main_texts(spark, medium_dir), "page_id", "text", "n_chars"
    )
    assert actual == sort_rows(expected)
