"""String helpers for rule-based processing of free text."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    regexp_replace,
    rint,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

# All Unicode whitespace characters; the last is the ideographic space (U+3000).
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_text(df: DataFrame, name: str) -> Column:
    """Cast a column of any type to string, formatting numbers without scientific notation.

    Spark casts the double 40000000000 to `4.0E10`, whose digits would cause false matches in substring rules.
    """
    value = col(quoted(name))
    text = value.cast("string")
    if not isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return text
    integer_text = when(
        value == rint(value), value.try_cast("decimal(38,0)").cast("string")
    )
    decimal_text = regexp_replace(format_string("%.20f", value), r"\.?0+$", "")
    return coalesce(integer_text, when(text.contains("E"), decimal_text), text)


def first_match(
    cases: Iterable[tuple[Column, Column | str | int]],
    default: Column | str | int | None,
) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true, else `default`."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        default
    )


def is_empty(text: Column) -> Column:
    """Return whether a string is null or empty. Whitespace-only strings are not empty."""
    return text.isNull() | (text == "")


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return when(is_empty(text), default).otherwise(text)


def keyword_category(
    text: Column, categories: Mapping[str, Sequence[str]], default: str | None = None
) -> Column:
    """Return the first category with a keyword that occurs in the text, matching by code point."""
    return first_match(
        (
            (reduce(or_, map(text.contains, keywords)), name)
            for name, keywords in categories.items()
        ),
        default,
    )


def text_before(text: Column, delimiter: str) -> Column:
    """Return the text before the first `delimiter` (all of it if absent), with surrounding whitespace trimmed."""
    return btrim(substring_index(text, delimiter, 1), lit(WHITESPACE))


def trimmed_or_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))
