"""Encode documents as blocks of token ids using a distributed vocabulary that is never collected.

A block packs a few megabytes of documents into one row. Its words are deduplicated before the
vocabulary join, so even the most frequent word adds one row per block. Words are 64-bit hashes.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.llm.common.arrays import (
    list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallyleaf.llm.common.frames import Materializer, scratch_tables, text_or_empty
from tallyleaf.llm.common.utf8 import Texts, rechunk_batches
from tallyleaf.operators.ordering import number_rows
from tallyleaf.runtime import default_setting

UNKNOWN_TOKEN_ID = 0

_END_OF_TEXT = 0
_DOCUMENTS_SCHEMA = "doc_ids array<long>, learned array<boolean>, lengths array<long>"
_DOCUMENT_COLUMNS = ["doc_ids", "learned", "lengths"]

# Parquet reads and writes hundreds of rows at a time, which here would be all of a task's blocks.
_ONE_ROW_PER_GROUP = {"parquet.block.row.count.limit": "1"}


@dataclass(frozen=True)
class Block:
    """One row of ``TokenBlocks.numbered``. Each document is terminated by an end token."""

    number: int
    doc_ids: pa.Array
    learned: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        """Iterate over the blocks in a partition."""
        for batch in batches:
            for row in range(len(batch)):
                yield cls(
                    batch["block"][row].as_py(),
                    batch["doc_ids"][row].values,
                    batch["learned"][row].values.to_numpy(zero_copy_only=False),
                    batch["lengths"][row].values.to_numpy(),
                    batch["tokens"][row].values.to_numpy(),
                )

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token as columns, left-padding texts with end tokens."""
        offsets = lengths_to_offsets(self.lengths)
        columns = [self.tokens]
        for _ in range(order - 1):
            previous_tokens = np.roll(columns[0], 1)
            previous_tokens[offsets[:-1]] = self.tokens[-1]
            columns.insert(0, previous_tokens)
        return columns


class TokenBlocks:
    """Blocks of tokenised documents, ASCII-lowercased and split on ASCII whitespace."""

    def __init__(
        self,
        docs: DataFrame,
        train_filter: Column,
        task_tokens: int,
        materialize: Materializer,
    ):
        rows = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(train_filter, F.lit(False)).alias("learned"),
            text_or_empty().alias("text"),
        )
        schema = f"{_DOCUMENTS_SCHEMA}, words array<long>, counts array<long>, codes array<int>"
        tokenised = rows.mapInArrow(partial(_tokenise_blocks, 6 * task_tokens), schema)
        blocks = tokenised.withColumn("block", F.monotonically_increasing_id())
        self._blocks = materialize(blocks, **_ONE_ROW_PER_GROUP)

    def vocabulary(self, materialize: Materializer) -> DataFrame:
        """Build the vocabulary (``word``, ``count``, ``id``) from the training documents.

        Ids start at 1 and are assigned in descending order of count.
        """
        entries = self._blocks.select(F.inline(F.arrays_zip("words", "counts")))
        by_word = entries.filter("counts > 0").groupBy(F.col("words").alias("word"))
        word_counts = by_word.agg(F.sum("counts").alias("count"))
        return number_rows(materialize(word_counts), [F.desc("count"), "word"], "id")

    def numbered(self, vocabulary: DataFrame, materialize: Materializer) -> DataFrame:
        """Store the blocks with ``tokens`` as ids; out-of-vocabulary words get ``UNKNOWN_TOKEN_ID``."""
        block_words = self._blocks.select(
            "block", F.posexplode("words").alias("code", "word")
        )
        id_lookup = block_words.join(vocabulary, "word").select("block", "code", "id")
        blocks = self._blocks.select(
            F.col("block").alias("block"), *_DOCUMENT_COLUMNS, "codes"
        )
        schema = f"block long, {_DOCUMENTS_SCHEMA}, tokens array<long>"
        # Materializing the ids frees the join's shuffle data before the blocks are shuffled.
        with scratch_tables(vocabulary.sparkSession) as materialize_temp:
            cogrouped = blocks.groupBy("block").cogroup(
                materialize_temp(id_lookup).groupBy("block")
            )
            return materialize(
                cogrouped.applyInArrow(_encode_tokens, schema), **_ONE_ROW_PER_GROUP
            )


def single_block_batches(spark: SparkSession) -> AbstractContextManager:
    """Send full blocks to Python one per Arrow batch, since the batches use off-heap memory."""
    return default_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def _tokenise_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rechunk_batches(batches, size=size):
        hashed_chunks = [
            _token_hashes(chunk["text"]) for chunk in rechunk_batches([block])
        ]
        hashes, lengths = map(np.concatenate, zip(*hashed_chunks, strict=True))
        encoded = pc.dictionary_encode(pa.array(hashes))
        words = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        train_mask = np.repeat(block["learned"].to_numpy(zero_copy_only=False), lengths)
        offsets = np.array([0, len(block)])
        yield pa.record_batch(
            {
                "doc_ids": list_array(block["doc_id"], offsets),
                "learned": list_array(block["learned"], offsets),
                "lengths": list_array(lengths, offsets),
                "words": matrix_to_list_array(words[None]),
                "counts": matrix_to_list_array(
                    np.bincount(codes[train_mask], minlength=len(words))[None]
                ),
                "codes": matrix_to_list_array(codes[None]),
            }
        )


def _token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Texts.of(pc.ascii_lower(column)).words()
    offsets = lengths_to_offsets(words.counts + 1)
    hashes = np.full(offsets[-1], _END_OF_TEXT, np.int64)
    hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes().view(np.int64)
    return hashes, words.counts + 1


def _encode_tokens(block: pa.Table, known: pa.Table) -> pa.Table:
    codes = block["codes"][0].values.to_numpy()
    ids = np.full(codes.max() + 1, UNKNOWN_TOKEN_ID, np.int64)
    ids[known["code"].to_numpy()] = known["id"].to_numpy()
    tokens = matrix_to_list_array(ids[codes][None])
    return block.select(["block", *_DOCUMENT_COLUMNS]).append_column("tokens", tokens)
