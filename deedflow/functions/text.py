"""Text search, tokenization and formatting."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    format_number,
    lit,
    lower,
    regexp_extract_all,
    translate,
    when,
)

UNKNOWN_TYPE = "Unknown"


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``substrings`` (case-insensitive, accent-sensitive, no wildcards)."""
    return reduce(
        or_,
        (lower(text).contains(lower(lit(substring))) for substring in substrings),
        lit(False),
    )


def title_words(title: Column) -> Column:
    """Tokenize a title into distinct lowercase words and numbers."""
    return array_distinct(
        regexp_extract_all(lower(title), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def type_label(name: Column) -> Column:
    """Return a type's chart label, using ``Unknown`` for a null or empty name."""
    return when(name != "", name).otherwise(UNKNOWN_TYPE)


def dotted_thousands(number: Column) -> Column:
    """Format an integer with Vietnamese thousands separators, such as ``1.234.567``."""
    return translate(format_number(number, 0), ",", ".")
