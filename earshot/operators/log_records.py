"""Typing the raw records of the CSV play log: ``index,song,artist,time``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import evaluate_once
from earshot.functions.csv_records import field_value, join_record, split_record
from earshot.operators.plays import with_play_time
from earshot.schemas import TRACK_KEY

FIELDS = ("row_index", *TRACK_KEY, "played_at")
_ROW_INDEX_PATTERN = r"\A\d{1,18}\z"


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse each ``csv_line`` into its fields, ``play_time`` and ``problem`` (null if valid)."""
    index = F.col("row_index")
    parse_error = (
        F.when(F.col("fields").isNull(), "not_four_fields")
        .when(index.isNull(), "bad_index")
        .when(F.col("play_time").isNull(), "unreadable_time")
    )
    return (
        raw.withColumn(
            "fields", evaluate_once(split_record(F.col("csv_line"), len(FIELDS)))
        )
        .withColumns(
            {name: field_value(F.get("fields", i)) for i, name in enumerate(FIELDS)}
        )
        .withColumn(
            "row_index",
            F.when(index.rlike(_ROW_INDEX_PATTERN), index.try_cast("bigint")),
        )
        .transform(with_play_time)
        .withColumn("problem", parse_error)
        .drop("fields")
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return records with four fields, a valid index and a parseable timestamp."""
    valid = parsed.filter(F.col("problem").isNull())
    return valid.select("listener_id", "batch_id", *FIELDS, "play_time")


def filter_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return invalid records: headers, bad timestamps, and blank, truncated or merged lines."""
    return parsed.filter(F.col("problem").isNotNull())


def serialize_records(records: DataFrame) -> DataFrame:
    """Write fields to ``csv_line``, keeping listener and batch; inverts :func:`parse_records`."""
    line = join_record(*map(F.col, FIELDS))
    return records.select("listener_id", "batch_id", line.alias("csv_line"))
