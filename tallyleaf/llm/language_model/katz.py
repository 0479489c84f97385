"""Fit and score a Katz backoff language model stored as three partitioned Spark tables.

``vocabulary`` maps words to ids, ``ngrams`` holds the word ids and count of each n-gram, and
``contexts`` holds each context's total and backoff weight. Nothing is pruned. Scoring shuffles
n-grams to their shards, and only one partial sum per document and shard is shuffled back.
"""

import math
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.llm.common.frames import (
    SaltedAggregator,
    Materializer,
    broadcast_if_small,
    scratch_tables,
    shard_count,
    store,
)
from tallyleaf.llm.language_model import tasks
from tallyleaf.llm.language_model.estimates import (
    SHARD_STRIDE,
    ShardLayout,
    Unigrams,
    good_turing_discounts,
)
from tallyleaf.llm.language_model.tokens import TokenBlocks, single_block_batches
from tallyleaf.runtime import make_temp_path, get_parallelism
from tallyleaf.sources.tables import read_json, read_table, table_path, write_json

# Scoring shuffles about three times the input size, so large models score half their shards per pass.
_MAX_PASSES = 2


@dataclass(frozen=True)
class KatzSettings:
    """The maximum n-gram order, and the count threshold above which no discount is applied.

    ``task_tokens`` limits how many tokens a task holds in memory and does not affect results.
    """

    order: int = 2
    trusted_above: int = 5
    task_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError("a backoff model needs an order of at least 2")


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored in ``folder``.

    A text is tokenised into ASCII-lowercased words plus an end token; a null text has only the end
    token. In every context, the probabilities of all words and the unknown token sum to 1. If
    discounting frees no mass in a context, its total is increased by one so that no text has
    probability 0. A model fitted on no data assigns probability 1 to every text.
    """

    folder: str
    settings: KatzSettings
    layout: ShardLayout
    shares: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: KatzSettings = KatzSettings(),
        folder: str | None = None,
    ) -> "KatzModel":
        """Fit on all rows, including duplicates. ``folder`` must not already contain a model."""
        with scratch_tables(docs.sparkSession) as materialize:
            return _fit(docs, F.lit(True), settings, folder, materialize)[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a model that ``fit`` saved to ``folder``."""
        metadata = read_json(spark, folder, "model")
        settings = KatzSettings(**metadata["settings"])
        unigrams = _fit_unigrams(read_table(spark, folder, "vocabulary"), settings)
        discounts = [np.array(ratios) for ratios in metadata["shares"]]
        return cls(
            folder, settings, ShardLayout(unigrams, metadata["shards"]), discounts
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` and ``add_one_score`` per row.

        Both scores are log10 probabilities of the whole text: one under this model, the other under
        a unigram baseline with add-one smoothing. Null and duplicate ids are passed through.
        """
        spark = docs.sparkSession
        with scratch_tables(spark) as materialize:
            token_blocks = TokenBlocks(
                docs, F.lit(False), self.settings.task_tokens, materialize
            )
            vocabulary = read_table(spark, self.folder, "vocabulary")
            return _score(
                self, token_blocks.numbered(vocabulary, materialize), materialize
            )

    def rows_by_shard(self, spark: SparkSession) -> DataFrame:
        """Return the n-gram counts and context rows that each shard needs for scoring.

        A context with a single distinct word is replicated to every shard of that word. Any other
        context goes only to shards where it or a successor was counted. A shard therefore gets at
        most two contexts per n-gram, however many contexts end in a frequent word.
        """
        ngrams = read_table(spark, self.folder, "ngrams")
        contexts = read_table(spark, self.folder, "contexts")
        shard = (
            F.element_at("context", -1) * SHARD_STRIDE + F.col("split")
        ) % self.layout.shards
        sharded_contexts = (
            contexts.filter(F.array_min("context") == F.array_max("context"))
            .withColumn("split", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)))
            .select(shard.alias("shard"), "context", "total", "backoff")
        )
        if self.settings.order > 2:
            layout, order = self.layout, self.settings.order
            context_shards = ngrams.groupBy("shard").applyInArrow(
                lambda rows: tasks.map_contexts_to_shards(rows, layout, order),
                tasks.CONTEXT_SHARDS_SCHEMA,
            )
            by_context = SaltedAggregator(
                context_shards.distinct(), ["context"], "shard"
            )
            mixed_contexts = by_context.join(by_context.agg().join(contexts, "context"))
            sharded_contexts = sharded_contexts.union(
                mixed_contexts.select(*sharded_contexts.columns)
            )
        # Long runs of null lists are very slow to transfer to Python, so n-grams get an empty context.
        counts = ngrams.withColumn("context", F.array().cast("array<long>"))
        return counts.unionByName(sharded_contexts, allowMissingColumns=True)


def fit_and_score(
    docs: DataFrame,
    train_filter: Column,
    settings: KatzSettings = KatzSettings(),
    folder: str | None = None,
) -> tuple[KatzModel, DataFrame]:
    """Fit on the rows where ``train_filter`` is true and score all rows, reading the texts once."""
    with scratch_tables(docs.sparkSession) as materialize:
        model, blocks = _fit(docs, train_filter, settings, folder, materialize)
        return model, _score(model, blocks, materialize)


def _fit(
    docs: DataFrame,
    train_filter: Column,
    settings: KatzSettings,
    folder: str | None,
    materialize: Materializer,
) -> tuple[KatzModel, DataFrame]:
    spark = docs.sparkSession
    folder = folder or make_temp_path(spark, "language-model")
    with scratch_tables(spark) as materialize_temp:
        token_blocks = TokenBlocks(
            docs, train_filter, settings.task_tokens, materialize_temp
        )
        vocabulary = store(
            token_blocks.vocabulary(materialize_temp), table_path(folder, "vocabulary")
        )
        blocks = token_blocks.numbered(vocabulary, materialize)
    unigrams = _fit_unigrams(vocabulary, settings)
    layout = ShardLayout(
        unigrams, shard_count(spark, unigrams.n_tokens, settings.task_tokens)
    )
    order = settings.order
    count_ngrams = partial(tasks.block_counts, layout, order)
    partial_counts = blocks.mapInArrow(
        count_ngrams, _ngram_schema(order, "array<long>")
    )
    total_counts = partial_counts.groupBy("shard").applyInArrow(
        lambda rows: tasks.sum_counts(rows, order), _ngram_schema(order, "long")
    )
    with single_block_batches(spark):
        ngrams = store(total_counts, table_path(folder, "ngrams"))
    discounts = _discounts_by_length(ngrams, settings)
    context_partials = ngrams.groupBy("shard").applyInArrow(
        lambda rows: tasks.compute_context_partials(rows, layout, discounts),
        tasks.CONTEXT_PARTIALS_SCHEMA,
    )
    store(
        _compute_backoff_weights(context_partials, settings.order),
        table_path(folder, "contexts"),
    )
    metadata = {"settings": asdict(settings), "shards": layout.shards}
    write_json(
        spark,
        {**metadata, "shares": [ratios.tolist() for ratios in discounts]},
        folder,
        "model",
    )
    return KatzModel(folder, settings, layout, discounts), blocks


def _ngram_schema(order: int, data_type: str) -> str:
    return ", ".join(
        ["shard long", *(f"{name} {data_type}" for name in tasks.ngram_columns(order))]
    )


def _fit_unigrams(vocabulary: DataFrame, settings: KatzSettings) -> Unigrams:
    counts_of_counts = vocabulary.groupBy("count").agg(F.count("*")).collect()
    return Unigrams.of(dict(counts_of_counts), settings.trusted_above)


def _discounts_by_length(ngrams: DataFrame, settings: KatzSettings) -> list[np.ndarray]:
    *word_columns, _ = tasks.ngram_columns(settings.order)
    total = F.sum("count").alias("count")
    lower_orders = [
        ngrams.groupBy(word_columns[-length:]).agg(total)
        for length in range(2, settings.order)
    ]
    is_rare = F.col("count") <= settings.trusted_above + 1
    rare_ngrams = (df.filter(is_rare) for df in [*lower_orders, ngrams])
    counts_of_counts = (
        dict(df.groupBy("count").agg(F.count("*")).collect()) for df in rare_ngrams
    )
    return [
        good_turing_discounts(histogram, settings.trusted_above)
        for histogram in counts_of_counts
    ]


def _compute_backoff_weights(context_partials: DataFrame, order: int) -> DataFrame:
    """Compute each context's ``total`` and the ``backoff`` weight that normalises its probabilities.

    The weight is the probability mass freed by discounting, divided by the mass that the next
    shorter context assigns to words never seen after this context.
    """
    sums = [F.sum(name).alias(name) for name in ("seen", "freed", "lower")]
    pseudocount = (F.col("freed") == 0).cast("double")
    totals = (
        context_partials.groupBy("context", "splits")
        .agg(*sums)
        .withColumns(
            {
                "total": F.col("seen") + pseudocount,
                "freed": F.col("freed") + pseudocount,
            }
        )
    )
    length = F.size("context")
    context_dfs = [totals.filter(length == 1)]
    if order > 2:
        suffix_totals = totals.select(
            F.col("context").alias("tail"), F.col("total").alias("tail_total")
        )
        higher_order = totals.filter(length > 1).withColumn(
            "tail", F.slice("context", 2, order)
        )
        lower_order_mass = F.col("lower") / F.col("tail_total")
        context_dfs.append(
            higher_order.join(suffix_totals, "tail").withColumn(
                "lower", lower_order_mass
            )
        )
    backoff = (F.col("freed") / F.col("total") / (1 - F.col("lower"))).alias("backoff")
    weight_dfs = [
        df.select("context", "splits", "total", backoff) for df in context_dfs
    ]
    return reduce(DataFrame.union, weight_dfs)


def _score(model: KatzModel, blocks: DataFrame, materialize: Materializer) -> DataFrame:
    """Score the blocks, replicating hot shards across salt buckets (``lanes``) to reduce skew."""
    spark = blocks.sparkSession
    layout = model.layout
    settings = model.settings
    loads = blocks.mapInArrow(
        partial(tasks.shard_loads, layout), "shard long, load long"
    )
    salt_counts = loads.groupBy("shard").agg(
        F.ceil(F.sum("load") / (2 * settings.task_tokens))
    )
    n_passes = min(math.ceil(layout.shards / (2 * get_parallelism(spark))), _MAX_PASSES)
    boundaries = [layout.shards * n // n_passes for n in range(n_passes + 1)]
    summaries = blocks.mapInArrow(
        partial(tasks.summarise, layout.unigrams), tasks.SUMMARIES_SCHEMA
    )
    with single_block_batches(spark):
        hot_shards = broadcast_if_small(
            materialize(salt_counts.toDF("shard", "lanes").filter("lanes > 1"))
        )
        costs = [
            materialize(
                _compute_document_costs(model, blocks, hot_shards, range(*span))
            )
            for span in pairwise(boundaries)
        ]
        score = (-F.sum("cost") * tasks.COST_UNIT).alias("score")
        scores = reduce(DataFrame.union, costs).groupBy("block", "place").agg(score)
        return store(summaries.join(scores, ["block", "place"]).drop("block", "place"))


def _compute_document_costs(
    model: KatzModel, blocks: DataFrame, hot_shards: DataFrame, shards: range
) -> DataFrame:
    """Sum each document's cost (negative log-probability) over the n-grams in ``shards``."""
    layout = model.layout
    discounts = model.shares
    settings = model.settings
    n_salts = F.coalesce("lanes", F.lit(1))
    schema = (
        f"{_ngram_schema(settings.order, 'array<long>')}, place array<int>, block long"
    )
    queries = (
        blocks.mapInArrow(
            partial(tasks.block_questions, layout, settings.order, shards), schema
        )
        .join(hot_shards, "shard", "left")
        .withColumn("lane", F.pmod(F.xxhash64("block"), n_salts))
    )
    model_rows = (
        model.rows_by_shard(blocks.sparkSession)
        .filter(F.col("shard").between(shards[0], shards[-1]))
        .join(hot_shards, "shard", "left")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    query_groups, model_groups = (
        df.drop("lanes").groupBy("shard", "lane") for df in (queries, model_rows)
    )
    costs = query_groups.cogroup(model_groups).applyInArrow(
        lambda left, right: tasks.score_ngram_queries(
            left, right, layout.unigrams, discounts
        ),
        tasks.COSTS_SCHEMA,
    )
    return costs.groupBy("block").applyInArrow(
        tasks.sum_costs, tasks.DOCUMENT_COSTS_SCHEMA
    )
