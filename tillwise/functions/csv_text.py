"""Expressions for parsing CSV text whose schema varies by row, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Matches a field and its trailing comma. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def records(content: Column | str) -> Column:
    """Split file content on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Records without quotes (the common case) skip regex extraction."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def plain_decimal(field: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double; return null for other formats."""
    return when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))


def plain_time(field: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp; return null if invalid."""
    return when(
        field.rlike(_TIMESTAMP_PATTERN), concat(field, lit("Z")).try_cast("timestamp")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
