"""A document quality classifier using boosted trees over text statistics."""

from tallyleaf.llm.quality.classifier import QualityClassifier
from tallyleaf.llm.quality.trees import TreeSettings

__all__ = ["QualityClassifier", "TreeSettings"]
