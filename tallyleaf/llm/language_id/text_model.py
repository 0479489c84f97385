"""Per-language text likelihoods from hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.llm.common.arrays import matrix_to_list_array
from tallyleaf.llm.common.frames import scratch_tables, text_or_empty
from tallyleaf.llm.common.utf8 import Texts, rechunk_batches, sliding_byte_view
from tallyleaf.runtime import collect_bounded

# Together these limits cap the model size at 64 MB.
MAX_LANGUAGES = 256
_BUCKETS = 1 << 16

_SMOOTHING = 0.01


@dataclass(frozen=True)
class TextModel:
    """A naive Bayes model. ``log_shares`` has a row per language and a column per trigram hash."""

    languages: tuple[str, ...]
    log_shares: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "TextModel":
        """Fit the model on ``text`` trigram counts per ``lang``, skipping null labels."""
        labelled = docs.select(
            F.lower("lang").alias("lang"), text_or_empty().alias("text")
        ).dropna()
        partial_counts = labelled.mapInArrow(
            _count_trigrams, "lang string, bucket long, n long"
        )
        with scratch_tables(docs.sparkSession) as scratch:
            totals = scratch(
                partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            )
            lang_rows = collect_bounded(
                totals.select("lang").distinct(), MAX_LANGUAGES, "languages"
            )
            table = totals.toArrow()
        languages = sorted(row.lang for row in lang_rows)
        lang_indices = pc.index_in(
            table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = np.zeros((len(languages), _BUCKETS))
        counts[lang_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
        probs = (1 - _SMOOTHING) * counts / counts.sum(
            1, keepdims=True
        ) + _SMOOTHING / _BUCKETS
        return cls(tuple(languages), np.log(probs, dtype=np.float32))

    def log_likelihoods(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return an array of per-language log-likelihoods, all zeros for text under three bytes.

        Scores are divided by three because each byte appears in three overlapping trigrams.
        """
        broadcast_table = spark.sparkContext.broadcast(
            np.ascontiguousarray(self.log_shares.T)
        )

        @F.arrow_udf("array<double>")
        def score_texts(column: pa.Array) -> pa.Array:
            table = broadcast_table.value
            sums = [
                _sum_bucket_rows(table, buckets)
                for chunk in rechunk_batches([pa.record_batch({"text": column})])
                for buckets in _hash_trigrams(chunk["text"])
            ]
            return matrix_to_list_array(
                np.reshape(sums, (len(column), table.shape[1])) / 3
            )

        return score_texts(text_or_empty(text_col))


def _hash_trigrams(column: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's trigram hash buckets after ASCII lowercasing."""
    texts = Texts.of(pc.ascii_lower(column))
    buckets = (sliding_byte_view(texts.data, "<u4") << 8) * np.uint32(0x9E3779B1) >> 16
    for start, length in zip(
        texts.offsets.tolist(), texts.lengths.tolist(), strict=False
    ):
        yield buckets[start : start + max(length - 2, 0)]


def _sum_bucket_rows(table: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    chunks = np.split(buckets, range(_BUCKETS, len(buckets), _BUCKETS))
    return sum(np.ones(len(chunk)) @ table.take(chunk, axis=0) for chunk in chunks)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for chunk in rechunk_batches(batches):
        by_language = defaultdict(list)
        for lang, buckets in zip(
            chunk["lang"].to_pylist(), _hash_trigrams(chunk["text"]), strict=True
        ):
            by_language[lang].append(buckets)
        for lang, bucket_arrays in by_language.items():
            counts[lang] += np.bincount(
                np.concatenate(bucket_arrays), minlength=_BUCKETS
            )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    for lang, totals in counts.items():
        seen_buckets = np.flatnonzero(totals)
        labels = pa.repeat(lang, len(seen_buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": seen_buckets, "n": totals[seen_buckets]}
        )
