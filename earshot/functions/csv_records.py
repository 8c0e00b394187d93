"""Strict parsing and serialisation of RFC 4180 CSV records.

Spark's CSV parser silently repairs stray and unclosed quotes. Truncated or concatenated log
records must be detected as malformed instead, so records are matched against the grammar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def split_record(record: Column, num_fields: int) -> Column:
    """Split a record, keeping quotes. Null unless it has exactly ``num_fields`` valid fields."""
    record_pattern = r"\A" + ",".join([_FIELD_PATTERN] * num_fields) + r"\z"
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.rlike(record_pattern), fields)


def split_into_records(text: Column, num_fields: int) -> Column:
    """Split text into records. Only those with ``num_fields`` valid fields may be multiline."""
    record_pattern = ",".join([_FIELD_PATTERN] * num_fields)
    return F.regexp_extract_all(
        F.concat(text, F.lit("\n")), F.lit(rf"({record_pattern}|[^\n]*?)\r?\n"), 1
    )


def join_record(*values: Column) -> Column:
    """Serialise values as a CSV record, quoting only where needed. Nulls become empty fields."""

    def format_field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, values))


def field_value(field: Column) -> Column:
    """Unquote and unescape a CSV field. An empty field, quoted or not, becomes null."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
