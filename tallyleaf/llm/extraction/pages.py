"""Main-text extraction over a DataFrame of pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyleaf.llm.common.frames import valid_utf8_text
from tallyleaf.llm.extraction.blocks import parse_page
from tallyleaf.llm.extraction.labelling import CutCosts, content_blocks


def extract_main_text(pages: DataFrame, costs: CutCosts = CutCosts()) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each page's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. Null, empty and boilerplate-only pages
    yield an empty string. A block whose label costs tie is treated as boilerplate. Rows, including
    duplicates, are processed independently without a shuffle, and other columns are preserved.
    """

    @F.arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        articles = (content_blocks(parse_page(page.as_py()), costs) for page in html)
        return pa.array(
            ["\n".join(b.text for b in blocks) for blocks in articles], pa.string()
        )

    return pages.withColumn("text", extract_text(valid_utf8_text("html")))
