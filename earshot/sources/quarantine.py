"""Quarantine table where jobs store rejected input, so that no record is silently dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.log_records import filter_malformed_records
from earshot.operators.plays import filter_invalid_times
from earshot.schemas import TRACK_KEY
from earshot.session import materialize_to_parquet, get_shuffle_parallelism
from earshot.sources.tables import Table

_SCHEMA = (
    "source string, reason string, listener_id bigint, batch_id bigint, record string"
)
_CHUNK_SIZE = 10_000


class Quarantine(Table):
    """A table of records rejected by any job.

    ``source`` names the feed or store a record came from, and ``batch_id`` identifies its page,
    response or log batch. ``record`` is the raw text or, for a structured row, its fields as JSON.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA)

    def add(self, rejects: DataFrame, label: str = "") -> None:
        """Append rejected records idempotently.

        Micro-batches are deduplicated by ``label``. Without a label, records are matched against
        stored rejects by content, which also works if the input has grown since the previous run.
        """
        if not label and self.commits():
            rejects = self._not_yet_recorded(rejects)
        # Rebalance to avoid small files: rejects are few and spread across all tasks.
        self.append(rejects.hint("rebalance"), label)

    def _not_yet_recorded(self, rejects: DataFrame) -> DataFrame:
        """Return ``rejects`` minus those already stored, as a multiset difference."""
        counts_df = materialize_to_parquet(
            rejects.groupBy(*self.columns).agg(F.count("*").alias("copies"))
        )
        batch_id = F.col("batch_id")
        bounds_df = counts_df.agg(
            F.collect_set("source"), F.min(batch_id), F.max(batch_id)
        )
        sources, min_id, max_id = bounds_df.first()
        in_scope = F.col("source").isin(sources) & (
            batch_id.isNull() | batch_id.between(min_id, max_id)
        )
        stored_df = self.read().filter(in_scope).withColumn("copies", F.lit(-1))
        missing_df = (
            counts_df.union(stored_df)
            .groupBy(*self.columns)
            .agg(F.sum("copies").alias("copies"))
        )
        # Expand counts back into rows in chunks, to spread heavily duplicated records across tasks.
        chunks = F.explode(F.sequence("copies", F.lit(1), F.lit(-_CHUNK_SIZE))).alias(
            "lot"
        )
        copies = F.explode(F.sequence(F.lit(1), F.least("lot", F.lit(_CHUNK_SIZE))))
        chunked_df = (
            missing_df.filter("copies > 0")
            .select("*", chunks)
            .repartition(get_shuffle_parallelism(self.spark))
        )
        return chunked_df.select(*self.columns, copies)


def build_invalid_time_rejects(
    df: DataFrame, source: str, batch_col: str | None = None
) -> DataFrame:
    """Build rejects for parsed rows or items with a missing or invalid timestamp."""
    fields = [
        name
        for name in ("pos", "row_index", *TRACK_KEY, "played_at")
        if name in df.columns
    ]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return _build_rejects(
        filter_invalid_times(df), source, F.lit("unreadable_time"), batch_col, record
    )


def build_item_rejects(items: DataFrame) -> DataFrame:
    """Build rejects for polled page items with a missing or invalid timestamp."""
    return build_invalid_time_rejects(items, "feed", "page_seq")


def build_response_rejects(responses: DataFrame, reason: Column) -> DataFrame:
    """Build rejects for raw responses with a non-null rejection ``reason``."""
    rejected_df = responses.filter(reason.isNotNull())
    return _build_rejects(
        rejected_df, "responses", reason, "payload_id", F.col("payload")
    )


def build_log_rejects(parsed_df: DataFrame) -> DataFrame:
    """Build rejects for malformed log records."""
    return _build_rejects(
        filter_malformed_records(parsed_df),
        "log",
        F.col("problem"),
        "batch_id",
        F.col("csv_line"),
    )


def _build_rejects(
    df: DataFrame, source: str, reason: Column, batch_col: str | None, record: Column
) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        reason.alias("reason"),
        "listener_id",
        (F.col(batch_col) if batch_col else F.lit(None))
        .cast("bigint")
        .alias("batch_id"),
        record.alias("record"),
    )
