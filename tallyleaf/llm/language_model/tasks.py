"""Executor-side Arrow functions that process one block of documents or one shard of n-grams."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyleaf.llm.common.arrays import (
    run_start_mask,
    flatten_list_columns,
    group_into_lists,
    matrix_to_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    composite_sort_key,
    sorted_rows,
)
from tallyleaf.llm.language_model.estimates import (
    ShardLayout,
    Unigrams,
    apply_discounts,
)
from tallyleaf.llm.language_model.tokens import UNKNOWN_TOKEN_ID, Block

CONTEXT_PARTIALS_SCHEMA = (
    "context array<long>, splits long, seen long, freed double, lower double"
)
CONTEXT_SHARDS_SCHEMA = "context array<long>, shard long"
SUMMARIES_SCHEMA = "block long, place long, doc_id long, n_tokens long, n_known long, add_one_score double"
COSTS_SCHEMA = "block long, place array<long>, cost array<long>"
DOCUMENT_COSTS_SCHEMA = "block long, place long, cost long"

# Log-probabilities are summed as integer multiples of this unit, so sums are order-independent.
COST_UNIT = 2.0**-32

Batches = Iterator[pa.RecordBatch]


def ngram_columns(order: int) -> list[str]:
    """Return the column names for an n-gram's word ids and count."""
    return [*(f"word_{n}" for n in range(1, order + 1)), "count"]


def block_counts(layout: ShardLayout, order: int, batches: Batches) -> Batches:
    """Count the training n-grams in each block, yielding one row of lists per shard."""
    for block in Block.each(batches):
        train_mask = np.repeat(block.learned, block.lengths)
        columns = _count_by_key([column[train_mask] for column in block.ngrams(order)])
        by_shard = group_into_lists(layout.shard_of(columns[:order]), columns)
        yield pa.record_batch(by_shard, ["shard", *ngram_columns(order)])


def sum_counts(partial_counts: pa.Table, order: int) -> pa.Table:
    """Aggregate a shard's partial counts into one row per highest-order n-gram."""
    *ngrams, counts = flatten_list_columns(partial_counts, ngram_columns(order))
    columns = _count_by_key(ngrams, counts)
    shard_ids = np.full(len(columns[0]), partial_counts["shard"][0].as_py())
    return pa.table([shard_ids, *columns], ["shard", *ngram_columns(order)])


def compute_context_partials(
    shard: pa.Table, layout: ShardLayout, discounts: Sequence[np.ndarray]
) -> pa.Table:
    """Compute a shard's partial sums per context: count, count freed by discounting, and ``lower``.

    ``lower`` is the mass of the same successors at the next lower order: their probability if that
    order is unigrams, and their discounted count otherwise.
    """
    partials, lower_order = [], None
    for (*ngrams, counts), ratios in zip(
        _counts_by_order(shard, len(discounts) + 1), discounts, strict=True
    ):
        if lower_order is None:
            lower_order_mass = layout.unigrams.probabilities(ngrams[-1])
        else:
            lower_order_mass = _lookup_values(
                lower_order[:-1], ngrams[1:], lower_order[-1:]
            )[0]
        discounted_counts = apply_discounts(counts, ratios)
        lower_order = [*ngrams, discounted_counts]
        run_starts, _ = find_runs(*ngrams[:-1])
        columns = {
            "context": matrix_to_list_array(np.stack(ngrams[:-1], axis=1)[run_starts]),
            "splits": layout.splits(ngrams[-2][run_starts]),
            "seen": np.add.reduceat(counts, run_starts),
            "freed": np.add.reduceat(counts - discounted_counts, run_starts),
            "lower": np.add.reduceat(lower_order_mass, run_starts),
        }
        partials.append(pa.table(columns))
    return pa.concat_tables(partials)


def map_contexts_to_shards(
    shard: pa.Table, layout: ShardLayout, order: int
) -> pa.Table:
    """Map each context with multiple distinct words to its own shard and its successors' shards."""
    assignments = []
    for *ngrams, _ in _counts_by_order(shard, order)[1:]:
        mask = run_start_mask(*ngrams[:-1]) & _has_different_words(ngrams[:-1])
        *context, successor = (column[mask] for column in ngrams)
        context_array = matrix_to_list_array(np.stack(context, axis=1))
        for shard_key in (context, [*context, successor]):
            assignments.append(
                pa.table(
                    {"context": context_array, "shard": layout.shard_of(shard_key)}
                )
            )
    return pa.concat_tables(assignments)


def shard_loads(layout: ShardLayout, batches: Batches) -> Batches:
    """Count the tokens that each block will look up in each shard."""
    for block in Block.each(batches):
        counts = pc.value_counts(pa.array(layout.shard_of(block.ngrams(2))))
        yield pa.record_batch(counts.flatten(), ["shard", "load"])


def block_questions(
    layout: ShardLayout, order: int, shards: range, batches: Batches
) -> Batches:
    """Yield a query row per block and selected shard, listing n-gram counts by document index."""
    for block in Block.each(batches):
        columns = [*block.ngrams(order), parent_indices(block.lengths)]
        shard_ids = layout.shard_of(columns[:order])
        selected = np.flatnonzero(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )
        if not len(selected):
            continue
        *ngrams, doc_indices, counts = _count_by_key(
            [column[selected] for column in columns]
        )
        by_shard = group_into_lists(
            layout.shard_of(ngrams), [*ngrams, counts, doc_indices.astype(np.int32)]
        )
        block_ids = np.full(len(by_shard[0]), block.number)
        names = ["shard", *ngram_columns(order), "place", "block"]
        yield pa.record_batch([*by_shard, block_ids], names)


def score_ngram_queries(
    queries: pa.Table,
    model: pa.Table,
    unigrams: Unigrams,
    discounts: Sequence[np.ndarray],
) -> pa.Table:
    """Compute this shard's contribution to each document's negative log-probability.

    Costs are in multiples of ``COST_UNIT``. Like the queries, results are one row of lists per block.
    """
    if not len(queries):
        return pa.table(
            [queries["block"], *[queries["count"]] * 2], ["block", "place", "cost"]
        )
    *ngrams, counts, doc_indices = flatten_list_columns(
        queries, [*ngram_columns(len(discounts) + 1), "place"]
    )
    block_ids = np.repeat(
        queries["block"].to_numpy(), pc.list_value_length(queries["place"]).to_numpy()
    )
    factors = _probability_factors(ngrams, model, unigrams, discounts)
    costs = np.rint(-np.log10(factors) / COST_UNIT).astype(np.int64) * counts
    block_ids, *sums = _sum_by_document(block_ids, doc_indices.astype(np.int64), costs)
    return pa.table(group_into_lists(block_ids, sums), ["block", "place", "cost"])


def sum_costs(answers: pa.Table) -> pa.Table:
    """Aggregate one block's partial costs from all shards into one row per document."""
    doc_indices, costs = flatten_list_columns(answers, ["place", "cost"])
    block_ids = np.full(len(doc_indices), answers["block"][0].as_py())
    return pa.table(
        _sum_by_document(block_ids, doc_indices, costs), ["block", "place", "cost"]
    )


def summarise(unigrams: Unigrams, batches: Batches) -> Batches:
    """Compute each document's token counts and add-one smoothed unigram score."""
    add_one_total = unigrams.n_tokens + unigrams.n_words + 1
    for block in Block.each(batches):
        doc_starts = lengths_to_offsets(block.lengths)[:-1]
        log_probs = np.log10((unigrams.counts(block.tokens) + 1) / add_one_total)
        yield pa.record_batch(
            {
                "block": np.full(len(doc_starts), block.number),
                "place": np.arange(len(doc_starts)),
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    block.tokens != UNKNOWN_TOKEN_ID, doc_starts, dtype=np.int64
                ),
                "add_one_score": np.add.reduceat(log_probs, doc_starts),
            }
        )


def _probability_factors(
    queries: Sequence[np.ndarray],
    model: pa.Table,
    unigrams: Unigrams,
    discounts: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the factor that each n-gram contributes to the probability of its text.

    Uses Katz's recursion: observed n-grams use their discounted count and all others back off. A
    context with multiple distinct words may be missing from shards that hold none of its
    successors. Its backoff weight is therefore applied one token early, where the context itself
    is the n-gram, and divided out again if the next token's shard has the context.
    """
    ngram_counts = _counts_by_order(model, len(queries))

    def get_total_and_backoff(context: Sequence[np.ndarray]) -> list[np.ndarray]:
        rows = model.filter(
            pc.equal(pc.list_value_length(model["context"]), len(context))
        )
        context_keys = (
            pc.list_flatten(rows["context"]).to_numpy().reshape(-1, len(context)).T
        )
        values = [rows["total"].to_numpy(), rows["backoff"].to_numpy()]
        return _lookup_values(context_keys, context, values, default=1.0)

    def compute_probability(ngrams: Sequence[np.ndarray]) -> np.ndarray:
        context_len = len(ngrams) - 1
        if not context_len:
            return unigrams.probabilities(ngrams[0])
        *observed, counts = ngram_counts[context_len - 1]
        (discounted_counts,) = _lookup_values(
            observed, ngrams, [apply_discounts(counts, discounts[context_len - 1])]
        )
        total, backoff = get_total_and_backoff(ngrams[:-1])
        return np.where(
            discounted_counts > 0,
            discounted_counts / total,
            backoff * compute_probability(ngrams[1:]),
        )

    def get_early_backoff(context: Sequence[np.ndarray]) -> np.ndarray | int:
        suffixes = (context[start:] for start in range(len(context) - 1))
        return math.prod(
            np.where(_has_different_words(s), get_total_and_backoff(s)[1], 1.0)
            for s in suffixes
        )

    return compute_probability(queries) * (
        get_early_backoff(queries[1:]) / get_early_backoff(queries[:-1])
    )


def _has_different_words(context: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask of rows with multiple distinct words. It is false for start-of-text contexts."""
    return np.any(np.not_equal(context, context[-1]), axis=0)


def _count_by_key(
    columns: Sequence[np.ndarray], weights: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted distinct rows, with their count or summed weight as the last column."""
    sorted_columns = sorted_rows(columns if weights is None else [*columns, weights])
    run_starts, counts = find_runs(*sorted_columns[: len(columns)])
    totals = (
        counts if weights is None else np.add.reduceat(sorted_columns[-1], run_starts)
    )
    return [*(column[run_starts] for column in sorted_columns[: len(columns)]), totals]


def _counts_by_order(shard: pa.Table, order: int) -> list[list[np.ndarray]]:
    """Return n-gram counts for orders 2 to ``order``, rolled up from the highest order."""
    *ngrams, counts = (
        shard[name].drop_null().to_numpy() for name in ngram_columns(order)
    )
    ngram_counts = [_count_by_key(ngrams, counts)]
    while len(ngram_counts[0]) > 3:
        ngram_counts.insert(
            0, _count_by_key(ngram_counts[0][1:-1], ngram_counts[0][-1])
        )
    return ngram_counts


def _lookup_values(
    key_columns: Sequence[np.ndarray],
    query_columns: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    default: float = 0.0,
) -> list[np.ndarray]:
    """Look up the values for each query row, or ``default`` if absent. Keys must be unique."""
    keys = composite_sort_key(
        [np.concatenate(pair) for pair in zip(key_columns, query_columns, strict=True)]
    )
    table_keys, query_keys = np.split(keys, [len(key_columns[0])])
    sort_indices = np.append(np.argsort(table_keys, kind="stable"), len(table_keys))
    match_indices = sort_indices[
        np.searchsorted(table_keys[sort_indices[:-1]], query_keys)
    ]
    match_indices[np.append(table_keys, -1)[match_indices] != query_keys] = len(
        table_keys
    )
    return [np.append(column, default)[match_indices] for column in values]


def _sum_by_document(*columns: np.ndarray) -> list[np.ndarray]:
    """Sum costs per document, returning sorted ``block``, ``place`` and ``cost`` columns."""
    by_document = pa.table(columns, ["block", "place", "cost"]).group_by(
        ["block", "place"], False
    )
    sums = by_document.aggregate([("cost", "sum")])
    sorted_sums = sums.sort_by([("block", "ascending"), ("place", "ascending")])
    return [sorted_sums[name].to_numpy() for name in ("block", "place", "cost_sum")]
