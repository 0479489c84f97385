"""Language identification for web pages from their text, HTML and URLs."""

from tallyleaf.llm.language_id.fusion import FusionSettings, identify_languages
from tallyleaf.llm.language_id.text_model import TextModel

__all__ = ["FusionSettings", "TextModel", "identify_languages"]
