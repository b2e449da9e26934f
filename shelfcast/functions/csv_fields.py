"""Column expressions for strict parsing of a single CSV line.

Spark's CSV parser silently repairs malformed quoting and pads short lines. Ingestion needs to
distinguish those lines from valid ones, so it splits lines with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNTERMINATED_LINE_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNTERMINATED_LINE_PATTERN)


def split_line(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def field_value(field: Column) -> Column:
    """Unquote a field from :func:`split_line`. Empty fields, quoted or not, become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
