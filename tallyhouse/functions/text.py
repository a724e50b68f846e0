"""Expressions on string columns."""

from __future__ import annotations

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    rtrim,
    substr,
    translate,
)


def filled(*columns: str) -> Column:
    """Return a predicate that is true when all columns are non-null and non-empty."""
    return reduce(and_, (col(column) != "" for column in columns))


def null_as_empty(column: str) -> Column:
    """Replace nulls with an empty string, preserving the column name."""
    return coalesce(column, lit("")).alias(column)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def folded(text: Column) -> Column:
    """Case-fold Latin, Greek and Cyrillic letters and strip precomposed or combining accents."""
    letters = "".join(filter(str.isalpha, map(chr, range(ord("A"), ord("ӿ") + 1))))
    base_letters = "".join(normalize("NFD", letter.casefold())[0] for letter in letters)
    stripped_text = regexp_replace(text, r"\p{InCombiningDiacriticalMarks}", "")
    return translate(stripped_text, letters, base_letters)


def exceeds_varchar_length(text: Column, max_length: int) -> Column:
    """Check whether the text is too long for `varchar(max_length)`, ignoring trailing spaces."""
    return length(rtrim(text)) > max_length


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based `position`; position 0 leaves the text unchanged."""
    return concat(left(text, position - 1), substr(text, position + 1))
