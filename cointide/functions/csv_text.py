"""CSV line parsing for files whose schema is unknown until the header has been read."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_remove,
    array_size,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from cointide.functions import ColumnOrName, as_column

CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
QUOTED_FIELD_PATTERN = r'(?s)^"(.*)"\z'


def split_non_empty_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. Most lines have no quotes and use a plain comma split."""
    line = as_column(line)
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a field and unescape the inner ones."""
    unescaped = replace(
        regexp_extract(field, QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(field.like('"%"'), unescaped).otherwise(field)


def field_at(fields: ColumnOrName, index: ColumnOrName | int) -> Column:
    """Return the unquoted field at a zero-based index, or null if the index is negative or out of range."""
    return unquote(get(fields, index))


def header_names(line: ColumnOrName) -> Column:
    """Parse a header line into unquoted column names."""
    return transform(split_raw_fields(line), unquote)


def has_column_names(header: Column, *names: str) -> Column:
    """Check whether the header contains an exact match for every name."""
    return header.isNotNull() & (
        array_size(array_except(lit(list(names)), header)) == 0
    )
