"""Cleaning, matching and scoring of text answers. Matching is always exact."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyleaf.functions.basics import quoted
from tallyleaf.functions.numbers import finite, row_total

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tags enclosing the answer in an HTML-formatted rating, and the punctuation to remove from it.
BOLD_OPEN = "<b>"
BOLD_CLOSE = "</b>"
LABEL_PUNCTUATION = ".():,"

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def text_array(col_names: Iterable[str]) -> Column:
    """The named columns as one ``array<string>``."""
    return F.array(*map(quoted, col_names)).cast("array<string>")


def extract_between(
    text: Column, opening: str = BOLD_OPEN, closing: str = BOLD_CLOSE
) -> Column:
    """Extract the text between the first opening tag and the closing tag.

    Returns null if there is no opening tag. Extraction also stops at a second opening tag or the
    end of the text. Whitespace is trimmed before searching for the closing tag, so a space just
    before that tag is preserved.
    """
    after_opening = F.split_part(text, F.lit(opening), F.lit(2))
    trimmed = F.btrim(after_opening, F.lit(WHITE_SPACE))
    return F.when(text.contains(opening), F.substring_index(trimmed, closing, 1))


def strip_chars(text: Column, characters: str = LABEL_PUNCTUATION) -> Column:
    """Remove all occurrences of the given characters from the text."""
    return F.translate(text, characters, "")


def clean_label(text: Column) -> Column:
    """Extract the bold answer from an HTML-formatted rating and remove its punctuation."""
    return strip_chars(extract_between(text))


def contains_flag(text: Column, pattern: str, regex: bool = False) -> Column:
    """Return 1 if the text contains ``pattern``, and 0 if it does not or is null."""
    is_match = text.rlike(pattern) if regex else text.contains(pattern)
    return F.when(is_match, 1).otherwise(0)


def map_values(text: Column, codes: Mapping[str, int]) -> Column:
    """Map labels to integer codes, returning null for null or unmapped labels."""
    # The optimizer constant-folds this into a single map literal.
    lookup = F.from_json(F.lit(json.dumps(dict(codes))), "map<string,int>")
    return F.try_element_at(lookup, text)


def scale_total(items: Sequence[Column], scores: Mapping[str, int]) -> Column:
    """Sum a scale's item scores for each row. Unmapped answers contribute 0."""
    return row_total([map_values(item, scores) for item in items]).cast("double")


def number_as_text(value: Column) -> Column:
    """Format a number as a category label: integers as plain digits, missing values as null."""
    int_value = value.try_cast("bigint")
    return F.when(int_value == value, int_value.cast("string")).otherwise(
        finite(value).cast("string")
    )


def parse_whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null for other text or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal_number(text: Column) -> Column:
    """Parse a finite decimal as a double, else null. Unlike Spark's cast, this rejects ``12d``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def require_parsed(parsed: Column, text: Column, message: Column | str) -> Column:
    """Return ``parsed``, or fail with ``message`` and the input if non-null text did not parse."""
    error = F.raise_error(F.concat(F.lit(message), F.lit(": "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), error))
