"""Encode several columns as one value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    lit,
    replace,
    sha2,
    split,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

# Keep null fields, and format TIMESTAMP_NTZ values like 2024-03-09T14:05:00.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timeZone": "UTC",
}

_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}e", _SEPARATOR: f"{_ESCAPE}s"}
_ESCAPED_NULL = f"{_ESCAPE}n"


def json_object(fields: Mapping[str, str]) -> Column:
    """Serialize columns to compact JSON under the given keys, in order, leaving non-ASCII text unescaped."""
    return to_json(
        struct(*(col(column).alias(key) for key, column in fields.items())),
        JSON_OPTIONS,
    )


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string."""
    return unhex(sha2(text, 256))


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the given string columns, so rows can be matched without shuffling the full text."""
    return digest(to_json(array(*columns)))


def concat_escaped(columns: Sequence[str]) -> Column:
    """Concatenate string columns losslessly by escaping nulls and separators."""
    fields = list(map(col, columns))
    for char, escaped in _ESCAPE_SEQUENCES.items():
        fields = [replace(field, lit(char), lit(escaped)) for field in fields]
    return concat_ws(
        _SEPARATOR, *(coalesce(field, lit(_ESCAPED_NULL)) for field in fields)
    )


def split_escaped(encoded: Column, n_fields: int) -> Column:
    """Split a `concat_escaped` value with `n_fields` fields into an array for `unescape_field_at`."""
    # `split` is faster, but would corrupt bytes that are not valid UTF-8.
    byte_safe_fields = (
        substring_index(substring_index(encoded, _SEPARATOR, i + 1), _SEPARATOR, -1)
        for i in range(n_fields)
    )
    return when(is_valid_utf8(encoded), split(encoded, _SEPARATOR)).otherwise(
        array(*byte_safe_fields)
    )


def unescape_field_at(fields: Column, index: int) -> Column:
    """Return the unescaped field at `index` in a `split_escaped` array."""
    field = fields[index]
    for char, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        field = replace(field, lit(escaped), lit(char))
    return when(fields[index] != _ESCAPED_NULL, field)
