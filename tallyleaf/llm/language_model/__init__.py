"""A distributed Katz backoff n-gram model for vocabularies and counts too large for one machine."""

from tallyleaf.llm.language_model.katz import KatzModel, KatzSettings, fit_and_score

__all__ = ["KatzModel", "KatzSettings", "fit_and_score"]
