"""Main text extraction from web pages, using a minimum graph cut to remove boilerplate."""

from tallyleaf.llm.extraction.labelling import CutCosts
from tallyleaf.llm.extraction.pages import extract_main_text

__all__ = ["CutCosts", "extract_main_text"]
