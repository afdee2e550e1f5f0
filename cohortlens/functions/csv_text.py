"""Parse fields and numbers from single CSV lines whose field count is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# With more digits before the decimal point, a cast to double would overflow to infinity, not null.
_FINITE_NUMBER_PATTERN = r"\A-?0*[0-9]{1,308}(\.[0-9]+)?\z"
_EXPORTED_NUMBER_PATTERN = r"\A(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"
_FIELD_AND_COMMA_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas inside quotes are not delimiters."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (octet_length(field) > 1)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of column names."""
    return transform(split_fields(line), unquote)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def parse_number(text: Column, data_type: DataType, exported: bool = False) -> Column:
    """Strictly parse `text` as `data_type`, returning null if it is malformed or out of range.

    With `exported`, a double may also have an exponent or be `NaN` or `Infinity`, as written by
    Spark. A cast alone is too lenient: it accepts padding, `+5` and `5d`, for example.
    """
    float_pattern = _EXPORTED_NUMBER_PATTERN if exported else _FINITE_NUMBER_PATTERN
    pattern = INTEGER_PATTERN if isinstance(data_type, IntegralType) else float_pattern
    return when(text.rlike(pattern), text.try_cast(data_type))
