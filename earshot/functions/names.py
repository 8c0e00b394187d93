"""Normalisation of song and artist names for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Normalise a name to Unicode NFC, lowercase it independently of locale and trim spaces."""
    # Spark has no built-in Unicode normalisation, so call the ICU library it bundles.
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    normalized = F.when(F.length(name) < F.octet_length(name), composed).otherwise(name)
    return F.trim(F.collate(F.lower(F.collate(normalized, "UNICODE")), "UTF8_BINARY"))


def folded(name: Column) -> Column:
    """Apply :func:`normalize_name` and collapse spaces, tabs and line breaks to single spaces."""
    return F.trim(F.regexp_replace(normalize_name(name), r"[ \t\n\r]+", " "))


def blank_to_null(name: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(name, F.lit(""))


def nulls_last(*col_names: str) -> list[Column]:
    """Return struct fields that make ``min`` compare these columns in order, with nulls last."""
    return [
        field
        for name in col_names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
