"""Strict parsing of individual CSV lines.

Spark's built-in CSV parser silently repairs stray quotes. These stricter expressions are needed
to report to the data provider why a line is malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# A field is either fully quoted, with inner quotes doubled, or has no quotes. The quantifiers are
# possessive, so matching takes linear time and constant stack space for any field length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Accepted format for each non-string type.
_VALUE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "decimal": r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
    "integer": r"-?[0-9]{1,9}",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null unless it matches the accepted format."""
    pattern = _VALUE_PATTERNS.get(data_type.typeName())
    if pattern is None:
        return text
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
