"""Finding and removing benchmark passages in training text, with built-in functions only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyleaf.functions.basics import quoted
from tallyleaf.llm.common.frames import (
    MAX_BROADCAST_ROWS,
    join_annotations,
    select_keyed_texts,
    store,
    text_or_empty,
    exclude_documents,
)
from tallyleaf.llm.common.spans import covered_length, assign_span_groups, span

# Words are parted by every ASCII character but letters and digits.
_WORD_DELIMITERS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_PREFIX_WORDS = 4


@dataclass(frozen=True)
class OverlapRule:
    """What counts as overlap, and how much of the benchmark is broadcast at once.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. A
    document is contaminated if at least one in ``one_in`` of its words lies in a window.
    """

    window_words: int = 13
    one_in: int = 20
    broadcast_bytes: int = 128 << 20


def words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case."""
    lowered = F.translate(text, _ALPHABET.upper(), _ALPHABET)
    return F.array_remove(F.split(lowered, f"[{_WORD_DELIMITERS}]+"), "")


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Each document's overlap with the items (``item_id``, ``text``) of a benchmark.

    Returns ``doc_id``, ``row_key``, ``n_words``, ``spans`` (the maximal runs of hit words, counted
    from 0), ``n_hit``, ``items`` (the ids of the items found, sorted as strings) and
    ``contaminated``. Texts are scanned in place; only hits and one row per document are shuffled.

    A null or empty text has no words, in either table. An item with a null id hits but is not
    listed, and a repeated item counts once. Repeated documents each get their row.
    """
    parts, leads = _partition_benchmark_windows(benchmark, rule)
    scans = [
        _find_window_matches(docs, part, leads, marks_documents=n == 0)
        for n, part in enumerate(parts)
    ]
    found = reduce(DataFrame.unionByName, scans)
    runs = (
        assign_span_groups(found)
        .groupBy("doc_id", "row_key", "run")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count_if(F.isnull("end")).alias("copies"),
            F.when(F.count("end") > 0, span(F.min("start"), F.max("end"))).alias(
                "span"
            ),
            _array_union_agg("items").alias("items"),
        )
    )
    documents = runs.groupBy("doc_id", "row_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sum("copies").alias("copies"),
        F.sort_array(F.collect_list("span")).alias("spans"),
        F.sort_array(_array_union_agg("items")).alias("items"),
    )
    n_hit = F.col("n_hit")
    return (
        documents.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumn("n_hit", covered_length(F.col("spans")))
        .withColumn(
            "contaminated", (n_hit > 0) & (n_hit * rule.one_in >= F.col("n_words"))
        )
        .drop("copies")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The documents that ``find_overlap`` does not call contaminated, unchanged."""
    return exclude_documents(
        docs, find_overlap(docs, benchmark, rule).filter("contaminated")
    )


def remove_overlap_spans(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """All documents, with each hit word and the break after it cut from ``text``.

    A text without hits, null included, and all other columns stay as they are.
    """
    hit = find_overlap(docs, benchmark, rule).filter(F.col("n_hit") > 0)
    joined, finding = join_annotations(
        docs, store(hit.select("doc_id", "row_key", "spans")), "left"
    )
    spans = finding("spans")
    pieces = F.regexp_extract_all(
        "text", F.lit(f"[^{_WORD_DELIMITERS}]+[{_WORD_DELIMITERS}]*"), 0
    )
    kept = F.filter(
        pieces, lambda _, n: ~F.exists(spans, lambda s: (s.start <= n) & (n < s.end))
    )
    cut = F.concat(
        F.regexp_extract("text", f"^[{_WORD_DELIMITERS}]*", 0), F.array_join(kept, "")
    )
    text = F.when(spans.isNull(), F.col("text")).otherwise(cut)
    return joined.withColumn("text", text).select(*map(quoted, docs.columns))


def _partition_benchmark_windows(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[list[DataFrame], list[int]]:
    """The distinct windows in parts small enough to broadcast, and the lengths of their leads.

    A window's lead is its first four words, or all that it has.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        words(text_or_empty()).alias("words"),
    ).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(rule.window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    each_window = F.transform(
        starts, lambda at: F.array_join(F.slice("words", at, length), " ")
    )
    windows = store(
        items.select(
            "item", length.alias("length"), F.explode(each_window).alias("window")
        )
        .groupBy("window", "length")
        .agg(F.collect_set("item").alias("items"))
    )
    size = F.octet_length("window") + F.octet_length(F.array_join("items", " " * 16))
    lead = F.least("length", F.lit(_PREFIX_WORDS))
    rows, total, leads = windows.agg(
        F.count("*"), F.sum(size), F.collect_set(lead)
    ).first()
    parts = math.ceil(
        max(rows / MAX_BROADCAST_ROWS, (total or 1) / rule.broadcast_bytes)
    )
    part = F.pmod(F.xxhash64("window"), parts)
    return [windows.filter(part == number) for number in range(parts)], sorted(leads)


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, leads: Sequence[int], marks_documents: bool
) -> DataFrame:
    """One row per occurrence of a window and, if asked, one without a span per document.

    At each position, the hash of the next words is looked up among the leads of each length. Only
    there is the whole window spelled out, and verified against the benchmark's own words. So a
    one-word item does not make every common word a reason to spell out longer windows.
    """
    opening = F.xxhash64(F.slice(F.split("window", " "), 1, _PREFIX_WORDS)).alias(
        "opening"
    )
    openings = windows.select(opening, "length").distinct()
    tokenised = select_keyed_texts(docs).select(
        "doc_id", "row_key", words(F.col("text")).alias("words")
    )
    # Position -1 stands for the document itself.
    start = F.col("start")
    positions = tokenised.withColumn(
        "start", F.explode(F.sequence(F.lit(-1), F.size("words") - 1))
    )
    hashes = [
        F.xxhash64(*[F.get("words", start + n) for n in range(lead)]) for lead in leads
    ]
    here = F.when(start >= 0, F.array(*hashes).cast("array<long>"))
    fits = start + F.col("length") <= F.size("words")
    spelled = F.when(
        fits, F.array_join(F.slice("words", start + 1, F.col("length")), " ")
    )
    return (
        positions.withColumn("opening", F.explode_outer(here))
        .join(F.broadcast(openings), "opening", "left")
        .withColumn("window", spelled)
        .join(F.broadcast(windows.select("window", "items")), "window", "left")
        .filter(F.col("items").isNotNull() | ((start < 0) & marks_documents))
        .select(
            "doc_id",
            "row_key",
            F.size("words").alias("n_words"),
            "start",
            (start + F.col("length")).alias("end"),
            "items",
        )
    )


def _array_union_agg(arrays: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
