"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é ß İ K 😀 a b",
    "nul\0byte \0",
    "A\x0bB\x0cC\rD",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key _salt salts node root rank_no digest row size copies spans start words key group "
    "score hash kept class_id"
).split()


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic sentences. For a given seed, shorter texts are prefixes of longer ones."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne tu ra so ve di pa".split()
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    words = (
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng = random.Random(seed)
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of ID, text, ``extra_schema`` and conflicting columns."""
    df = create_small_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return df.repartition(3).withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
