"""Combine a page's language signals using Bayes' rule.

The prior is refined hierarchically: corpus, top-level domain (TLD), domain, then host. Each level
adds its text-based counts to the parent prior at a fixed weight (Dirichlet smoothing). Counts from
the next finer level are excluded, so no page is counted twice or reinforces its own prediction.
The prior is then updated with the likelihoods of the page's text and its declared HTML language.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyleaf.functions.basics import constant_array
from tallyleaf.llm.common.frames import SaltedAggregator, store, text_or_empty
from tallyleaf.llm.language_id.text_model import TextModel

# The main country-code TLDs for each language.
TLDS_BY_LANGUAGE = {
    "ar": "ae eg jo sa",
    "de": "at ch de li",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "be ca ch fr lu mc",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn hk tw",
}

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class FusionSettings:
    """Weights for each source of evidence.

    ``smoothing`` is the parent prior's pseudo-count, in pages. ``suffix_share`` is the prior mass
    that a country-code TLD initially reserves for its own languages. Trust in a declared language
    is the corpus-wide agreement rate between declarations and text, capped at ``max_trust``.
    """

    smoothing: float = 5.0
    suffix_share: float = 0.7
    max_trust: float = 0.99


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("page_id",),
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Identify each row's language from its ``url``, ``html`` and extracted ``text``.

    Returns the ``keys`` columns, ``url``, ``host``, ``declared``, ``text_lang`` (the text-only
    prediction), ``lang`` and its posterior probability ``confidence``. Missing evidence is ignored:
    null or very short text, a URL without a host, and a declaration that is absent or unknown to
    the model. Ties resolve to the language that sorts first. A model without languages yields
    nulls. Duplicate rows are treated as separate pages.
    """
    languages = model.languages
    evidence = store(_extract_evidence(pages, keys, model))
    if not languages:
        null_cols = dict.fromkeys(["text_lang", "lang"], F.lit(None).cast("string"))
        return _select_output_columns(
            evidence.withColumns(
                {**null_cols, "confidence": F.lit(None).cast("double")}
            )
        )
    labels = constant_array(languages, "string")
    corpus_prior, trust = _corpus_statistics(evidence, languages, settings)
    by_host = SaltedAggregator(evidence, ["host"], "keys")
    host_counts = by_host.agg(at_host=_total("votes", languages)).filter(
        F.col("host") != ""
    )
    hosts = _with_priors(store(host_counts), corpus_prior, languages, settings)
    prior = F.coalesce(
        _update_prior("domain_prior", "at_host", "votes", settings), corpus_prior
    )
    mismatch_prob = (1 - trust) / max(len(languages) - 1, 1)
    declared_likelihoods = F.transform(
        labels, lambda x: F.when(x == F.col("declared"), trust).otherwise(mismatch_prob)
    )
    weights = F.zip_with(
        F.zip_with(prior, declared_likelihoods, _multiply), "by_text", _multiply
    )
    fused = by_host.join(hosts, "left").withColumn("weights", weights)
    return _select_output_columns(
        fused.withColumns(
            {
                "text_lang": F.when(
                    F.array_max("votes") > 0, _argmax_label(labels, "votes")
                ),
                "lang": _argmax_label(labels, "weights"),
                "confidence": F.array_max("weights") / _array_sum(F.col("weights")),
            }
        )
    )


def _select_output_columns(fused: DataFrame) -> DataFrame:
    host = F.nullif("host", F.lit("")).alias("host")
    return fused.select(
        "keys.*", "url", host, "declared", "text_lang", "lang", "confidence"
    )


def _extract_evidence(
    pages: DataFrame, keys: Sequence[str], model: TextModel
) -> DataFrame:
    """Extract each page's host, declared language and text likelihoods.

    ``by_text`` holds the relative likelihoods. ``votes`` holds them normalised to sum to 1, or all
    zeros if there is no usable text.
    """
    declared = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    host = F.lower(
        F.rtrim(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1), F.lit("."))
    )
    features = pages.select(
        F.struct(*keys).alias("keys"),
        "url",
        host.alias("host"),
        F.lower(F.coalesce(*declared)).alias("declared"),
        model.log_likelihoods(pages.sparkSession).alias("logs"),
    )
    by_text = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    has_text = (F.array_max("logs") < 0).cast("double")
    votes = F.transform(_normalise(F.col("by_text")), lambda x: x * has_text)
    return (
        features.withColumn("by_text", by_text).withColumn("votes", votes).drop("logs")
    )


def _corpus_statistics(
    evidence: DataFrame, languages: Sequence[str], settings: FusionSettings
) -> tuple[Column, float]:
    """Return the corpus language prior and the declaration agreement rate, both smoothed."""
    position = F.array_position(
        constant_array(languages, "string"), F.col("declared")
    ).cast("int")
    agreement = F.when(F.array_max("votes") > 0, F.get("votes", position - 1))
    totals = evidence.agg(
        _total("votes", languages), F.sum(agreement), F.count(agreement)
    )
    votes, agreement_sum, n_declared = totals.first()
    counts = [(count or 0) + 1 for count in votes]
    trust = ((agreement_sum or 0) + 0.9 * settings.smoothing) / (
        n_declared + settings.smoothing
    )
    trust = min(max(trust, 1 / len(languages)), settings.max_trust)
    return constant_array([count / sum(counts) for count in counts], "double"), trust


def _with_priors(
    hosts: DataFrame,
    corpus_prior: Column,
    languages: Sequence[str],
    settings: FusionSettings,
) -> DataFrame:
    """Add ``domain_prior``, each host's language prior before observing its own pages."""
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    enriched = hosts.withColumns(
        {"domain": domain, "suffix": F.substring_index("host", ".", -1)}
    )
    for level in ("domain", "suffix"):
        groups = SaltedAggregator(enriched, [level], "host")
        enriched = store(
            groups.join(groups.agg(**{f"at_{level}": _total("at_host", languages)}))
        )
    tld_matches = [
        F.col("suffix").isin(TLDS_BY_LANGUAGE.get(lang, "").split())
        for lang in languages
    ]
    tld_mask = F.array(*tld_matches).cast("array<double>")
    boost = (
        settings.suffix_share
        / (1 - settings.suffix_share)
        / F.greatest(_array_sum(tld_mask), F.lit(1.0))
    )
    boosted = F.zip_with(
        corpus_prior, tld_mask, lambda prob, flag: prob + flag * F.col("boost")
    )
    return (
        enriched.withColumn("boost", boost)
        .withColumn("hinted", _normalise(boosted))
        .withColumn(
            "suffix_prior", _update_prior("hinted", "at_suffix", "at_domain", settings)
        )
        .withColumn(
            "domain_prior",
            _update_prior("suffix_prior", "at_domain", "at_host", settings),
        )
        .select(*hosts.columns, "domain_prior")
    )


def _update_prior(
    prior: str, level_col: str, child_col: str, settings: FusionSettings
) -> Column:
    counts = F.zip_with(
        level_col, child_col, lambda total, child: F.greatest(total - child, F.lit(0.0))
    )
    return _normalise(
        F.zip_with(counts, prior, lambda n, prob: n + settings.smoothing * prob)
    )


def _total(votes_col: str, languages: Sequence[str]) -> Column:
    return F.array(*[F.sum(F.col(votes_col)[i]) for i in range(len(languages))])


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalise(values: Column) -> Column:
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(values, lambda x: x / total),
    )


def _multiply(first: Column, second: Column) -> Column:
    return first * second


def _argmax_label(labels: Column, weights_col: str) -> Column:
    return F.element_at(
        labels, F.array_position(weights_col, F.array_max(weights_col)).cast("int")
    )
