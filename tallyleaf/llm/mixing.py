"""Mixing sources to target weights, with built-in functions only.

A source is first taken whole as often as its target allows. The rest of the target is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document draws an
exponential key, divided by its quality, and documents are taken in order of their keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyleaf.functions.basics import quoted
from tallyleaf.llm.common.frames import (
    SaltedAggregator,
    broadcast_if_small,
    join_annotations,
    row_key,
    scratch_tables,
    store,
    text_or_empty,
)
from tallyleaf.operators.ordering import number_rows

SourceWeightFn = Callable[[DataFrame], DataFrame]

_QUALITY_RANGE = 1e-6, 1e6


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``share`` times the words of the corpus, and no source over ``max_epochs`` times.

    ``rows_per_range`` bounds how many documents are sorted together and changes no result.
    """

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    rows_per_range: int = 1000


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> SourceWeightFn:
    """Weights by source name. Other sources, and the null one, weigh ``default``."""
    listed = F.create_map(
        *[F.lit(x) for name, w in weights.items() for x in (name, float(w))]
    )
    weight = F.try_element_at(listed.cast("map<string, double>"), F.col("source"))
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(default))
    )


def cycled_weights(cycle: Sequence[float]) -> SourceWeightFn:
    """Weights dealt in turn to the sources in code point order, the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "turn")
        place = ((F.col("turn") - 1) % len(cycle)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit([*map(float, cycle)]), place)
        ).drop("turn")

    return weigh


def word_count(text: Column) -> Column:
    """The number of runs between ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plain_prose_weight(text: Column) -> Column:
    """A quality from 0 to 1 that halves when one byte in fifty starts a run of noisy symbols."""
    noise = F.regexp_count(text, F.lit(r"[!#$%&*@^|~]+"))
    return 1 / (1 + 50.0 * noise / F.greatest(F.octet_length(text), F.lit(1)))


def compute_sampling_plan(
    docs: DataFrame,
    weigh: SourceWeightFn,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """How often the mix takes each document of a table that also has a ``source``.

    ``weigh`` adds a ``weight`` to a table of sources, and ``quality`` is an expression over
    ``docs``. Returns one row per row: ``doc_id``, ``row_key``, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (the words wanted of its source), ``copies`` and ``taken``. A source
    misses its target by at most half a document, and reruns agree however the rows are split.

    Null is a source of its own. A source without words or without a positive weight has target 0
    and no copies. If the limit on epochs holds every source down, the mix is smaller than asked. A
    quality that is null, NaN or not positive counts as the least. Ties between keys go to the lower
    id; repeated rows are separate documents that follow each other.
    """
    source = F.col("source").cast("string")
    with scratch_tables(docs.sparkSession) as scratch:
        sized = scratch(
            docs.select(
                F.col("doc_id").cast("long").alias("doc_id"),
                row_key().alias("row_key"),
                F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("group"),
                word_count(text_or_empty()).alias("size"),
                _clamp_quality(F.lit(1.0) if quality is None else quality).alias(
                    "quality"
                ),
            )
        )
        by_source = SaltedAggregator(sized, ["group"], "row_key")
        sources = by_source.agg(source_size=F.sum("size"), rows=F.count("*"))
        named = sources.withColumn("source", _decode_source(F.col("group")))
        targets = scratch(
            _with_word_budgets(scratch(weigh(named)).drop("source"), settings)
        )
        keyed = scratch(_with_sampling_keys(by_source.join(targets), settings))
        return store(_with_copy_counts(_with_cumulative_words(keyed)))


def mix_sources(
    docs: DataFrame,
    weigh: SourceWeightFn,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """The mix of ``plan_mix``: each document once per copy, numbered from 1 in ``epoch``.

    That column replaces any of the same name. Rows that agree in id, text and source are all taken
    as often as the most taken of them.
    """
    plan = compute_sampling_plan(docs, weigh, quality, settings).filter(
        F.col("copies") > 0
    )
    taken = store(
        plan.groupBy("doc_id", "row_key", "source").agg(F.max("copies").alias("copies"))
    )
    joined, finding = join_annotations(docs, broadcast_if_small(taken), "inner")
    own = joined.filter(F.col("source").cast("string").eqNullSafe(finding("source")))
    columns = [quoted(name) for name in docs.columns if name.lower() != "epoch"]
    return own.select(
        *columns, F.explode(F.sequence(F.lit(1), finding("copies"))).alias("epoch")
    )


def _clamp_quality(quality: Column) -> Column:
    least, most = map(F.lit, _QUALITY_RANGE)
    return F.least(F.greatest(F.nanvl(quality.cast("double"), least), least), most)


def _decode_source(group: Column) -> Column:
    return F.when(group != "", F.substr(group, F.lit(2)))


def _with_word_budgets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Share the words by weight, and share anew what full sources cannot take, until all fit."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * float(settings.max_epochs)
    words_per_weight, n_full = 0.0, None
    while True:
        is_full = limit < weight * words_per_weight
        totals = sources.agg(
            F.count_if(is_full).alias("n_full"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_full, F.col("source_size")).otherwise(0)).alias(
                "full_words"
            ),
            F.sum(F.when(~is_full, weight).cast("decimal(38, 18)")).alias(
                "open_weight"
            ),
        ).first()
        if totals.n_full == n_full or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(limit, weight * words_per_weight)
            )
        left = totals.words * settings.share - totals.full_words * settings.max_epochs
        words_per_weight = max(left / float(totals.open_weight), words_per_weight)
        n_full = totals.n_full


def _with_sampling_keys(rows: DataFrame, settings: MixSettings) -> DataFrame:
    """Draw each document's key, and number the narrow range of keys that it falls in.

    Whatever the qualities, the logarithms of the keys have a density below 1 and span under 70. So
    no range expects more than ``rows_per_range`` documents, or the square root of the source's rows
    if that is more, and a source has at most 70 times that root of ranges.
    """
    bits = F.shiftrightunsigned(F.xxhash64("row_key", F.lit(settings.seed)), 12)
    key = -F.log((bits + 0.5) / float(1 << 52)) / F.col("quality")
    per_range = F.greatest(F.lit(settings.rows_per_range), F.sqrt("rows"))
    key_range = F.floor(F.log(key) * F.col("rows") / per_range)
    kept = "doc_id", "row_key", "group", "size", "source_size", "target"
    return rows.select(*kept, key.alias("key"), key_range.alias("range"))


def _with_cumulative_words(keyed: DataFrame) -> DataFrame:
    """Add the words of the source's documents with lower keys, summed range by range."""

    def sum_before(window: Window) -> Column:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("size").over(earlier), F.lit(0))

    ranges = keyed.groupBy("group", "range").agg(F.sum("size").alias("size"))
    offset = sum_before(Window.partitionBy("group").orderBy("range")).alias("offset")
    within = sum_before(
        Window.partitionBy("group", "range").orderBy("key", "doc_id", "row_key")
    )
    placed = keyed.join(ranges.select("group", "range", offset), ["group", "range"])
    return placed.withColumn("words_before", F.col("offset") + within)


def _with_copy_counts(placed: DataFrame) -> DataFrame:
    """Complete epochs, and one more copy if the document's middle lies within what is left."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    left = F.col("target") - epochs * F.col("source_size")
    copies = epochs + (F.col("words_before") + F.col("size") / 2 < left).cast("long")
    return placed.select(
        "doc_id",
        "row_key",
        _decode_source(F.col("group")).alias("source"),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
