"""Text expressions: character counts, alphabet letter counts and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.functions.dates import as_column

# Letters each language rule counts, after Unicode lower-casing.
LATIN_LETTERS = "a-z"
CYRILLIC_LETTERS = "а-яё"

# A plain decimal: optional sign, digits, optionally a dot and digits; nothing else.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def char_length(text) -> Column:
    """Number of Unicode code points, white space and newlines included."""
    return F.length(as_column(text))


def count_matches(text, pattern: str) -> Column:
    """Number of non-overlapping matches of a regular expression; 0 for NULL text."""
    return F.coalesce(F.regexp_count(as_column(text), F.lit(pattern)), F.lit(0)).cast("bigint")


def count_letters(text, letters: str) -> Column:
    """Number of characters of a character class body (such as 'a-z') after lower-casing; 0 for NULL.

    Deleting every other character and taking the length is one pass and allocates one string,
    where counting regex matches would build an array of all matches.
    """
    kept = F.regexp_replace(F.lower(F.coalesce(as_column(text), F.lit(""))), f"[^{letters}]", "")
    return F.length(kept).cast("bigint")


def count_latin(text) -> Column:
    """Letters a-z after lower-casing (accented Latin letters are not counted)."""
    return count_letters(text, LATIN_LETTERS)


def count_cyrillic(text) -> Column:
    """Letters а-я and ё after lower-casing."""
    return count_letters(text, CYRILLIC_LETTERS)


def is_blank(text) -> Column:
    """True for NULL, empty or white-space-only text (tabs and newlines included)."""
    return ~F.coalesce(as_column(text), F.lit("")).rlike(r"(?U)\S")


def join_nonempty(parts: Column, sep: str = " ") -> Column:
    """Join an array of strings, skipping NULL and empty elements. NULL array gives ''."""
    kept = F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda p: p.isNotNull() & (p != ""))
    return F.array_join(kept, sep)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))


def plain_decimal(text, precision: int = 28, scale: int = 6) -> Column:
    """Read text as DECIMAL(precision, scale) when it is a plain decimal with a dot, else NULL.

    Decimal commas ('4,37'), words and embedded spaces give NULL rather than a guess.
    """
    c = as_column(text)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))
