"""Strict parsing of a single CSV line.

Spark's CSV reader binds columns by position and repairs stray quotes. Input manifests vary in
column order, and malformed lines must be reported rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# An RFC 4180 field: either quoted with inner quotes doubled, or free of quotes and commas.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_csv_line(line: Column) -> Column:
    """Split a record into fields, or return null if it is malformed. Whitespace is preserved."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(RECORD_PATTERN), transform(fields, _unquote)
    )
