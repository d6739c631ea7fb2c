"""Column expressions for tokenizing text into words and fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    size,
    sort_array,
)

# A word is a run of ASCII letters; a field is a run of anything except ASCII whitespace.
WORD_PATTERN = "[a-z]+"
FIELD_PATTERN = r"\S+"


def tokens(text: Column | str) -> Column:
    """Split text into lowercase words. Digits, apostrophes and accented letters are delimiters."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def fields(line: Column | str) -> Column:
    """Split a line on ASCII whitespace. A null line returns an empty array."""
    return regexp_extract_all(coalesce(line, lit("")), lit(FIELD_PATTERN), 0)


def is_field(text: Column | str) -> Column:
    """Check whether the text is a single field: non-empty, with no ASCII whitespace."""
    return regexp_like(text, lit(rf"\A{FIELD_PATTERN}\z"))


def take_first(items: Column, limit: int | None) -> Column:
    """Return the first ``limit`` elements of an array, or all of them if ``limit`` is ``None``."""
    return items if limit is None else F.slice(items, 1, limit)


def drop_first(items: Column | str, n: Column | int) -> Column:
    """Drop the first ``n`` elements of an array."""
    return F.slice(items, n + 1, size(items))


def bigrams(words: Column | str) -> Column:
    """Return adjacent word pairs as an array of ``(w1, w2)`` structs."""
    n_pairs = greatest(size(words) - 1, lit(0))
    return arrays_zip(
        F.slice(words, 1, n_pairs).alias("w1"), drop_first(words, 1).alias("w2")
    )


def sorted_distinct_words(words: Column | str) -> Column:
    """Return the distinct words in alphabetical order."""
    return sort_array(array_distinct(words))
