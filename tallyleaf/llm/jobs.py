"""Jobs that run each corpus operator on a data directory, returning one row per document or page.

The directory contains the ``documents``, ``pages``, ``benchmark`` and ``labels`` Parquet tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.llm.common.frames import repartition_small_files, text_or_empty
from tallyleaf.llm.common.spans import covered_length
from tallyleaf.llm.decontamination import find_overlap
from tallyleaf.llm.dedup.exact import find_exact_duplicates
from tallyleaf.llm.dedup.near import find_near_duplicates
from tallyleaf.llm.dedup.passages import remove_repeated_passages
from tallyleaf.llm.extraction import extract_main_text
from tallyleaf.llm.language_id import TextModel, identify_languages
from tallyleaf.llm.language_model import fit_and_score
from tallyleaf.llm.mixing import (
    cycled_weights,
    plain_prose_weight,
    compute_sampling_plan,
)
from tallyleaf.llm.quality.classifier import MIN_SCORE, QualityClassifier
from tallyleaf.llm.secret_scan import SHAPES, scan_secrets
from tallyleaf.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(_read_input(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized data mixture.

    Source weights cycle through 1, 2 and 3, and no source is used more than three times over.
    """
    docs = _read_input(spark, data_dir, "documents")
    plan = compute_sampling_plan(
        docs, cycled_weights(SOURCE_WEIGHTS), plain_prose_weight(text_or_empty())
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_overlap(_read_input(spark, data_dir, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("items")).alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    held_out = _in_fold(2, 7)
    model, scores = fit_and_score(_read_input(spark, data_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.layout.unigrams.n_tokens).cast("long").alias("train_tokens"),
        F.col("add_one_score").alias("base_score"),
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of known kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    kinds = [shape.kind for shape in SHAPES]
    return scan_secrets(_read_input(spark, data_dir, "documents"), mask=None).select(
        "doc_id",
        *[_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document; a row has a ``page_id`` or a ``doc_id``.

    The text model is trained on the documents' ``lang`` labels. Documents have no HTML or URL, so
    their predictions rely on the text and can reveal questionable labels.
    """
    docs = _read_input(spark, data_dir, "documents")
    pages = extract_main_text(
        _read_input(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    combined = pages.unionByName(
        docs.select("doc_id", "text"), allowMissingColumns=True
    )
    return identify_languages(combined, TextModel.fit(docs), ["page_id", "doc_id"])


def fit_quality(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier, holding out a fifth of the labels to measure accuracy."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return QualityClassifier.fit(_read_input(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = _read_input(spark, data_dir, "documents")
    score = fit_quality(spark, data_dir).score()
    scored = docs.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from it."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a five-word shingle similarity of at least 0.8."""
    return find_near_duplicates(_read_input(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report removal statistics per document."""
    return remove_repeated_passages(_read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        covered_length(F.col("spans")).alias("n_removed"),
        _array_size(F.col("spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_small_files(read_table(spark, data_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")
