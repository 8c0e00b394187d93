"""Play tables that batch and streaming loads append to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators.joins import null_safe_join
from earshot.operators.marks import get_latest_watermarks
from earshot.operators.plays import (
    deduplicate_plays,
    filter_to_batch_dates,
    with_date_partitions,
    with_play_time,
)
from earshot.session import cached
from earshot.sources import landing
from earshot.sources.tables import Commit, Table

# Lineage columns trace a row back to the feed. Each loader populates those it has values for.
_LINEAGE_COLUMN_TYPES = {"page_seq": "bigint", "pos": "int", "payload_id": "bigint"}
_MIN_ROWS_PER_FILE = 10_000


class History(Table):
    """The live, append-only history of all loaded rows, partitioned by week.

    The parsed timestamp is stored alongside the raw string, so parsing happens once, at ingestion.
    Late-arriving plays spread each load over many dates, so daily partitions would create many
    small files.
    """

    def __init__(self, spark: SparkSession, path: str):
        lineage_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _LINEAGE_COLUMN_TYPES.items()
        )
        schema = f"{schemas.STORED_PLAYS}, played_at string, {lineage_ddl}"
        super().__init__(spark, path, schema, "play_week")
        self._marks = Table(
            spark, f"{path}/_marks", "listener_id bigint, mark timestamp"
        )

    def append(self, df: DataFrame, label: str = "", gather: bool = True) -> Commit:
        """Append rows with a ``play_time`` column, filling missing lineage columns with nulls."""
        missing_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _LINEAGE_COLUMN_TYPES.items()
            if name not in df.columns
        }
        return super().append(
            with_date_partitions(df).withColumns(missing_columns), label, gather
        )

    def append_in_bulk(self, df: DataFrame, label: str) -> Commit:
        """Like :meth:`append`, but skip the shuffle if the output files will be large enough."""
        if existing_commit := self._labelled(label):
            return existing_commit
        rows_per_file = (
            with_date_partitions(df)
            .groupBy(F.spark_partition_id(), self.partition)
            .count()
        )
        (avg_rows_per_file,) = rows_per_file.agg(F.avg("count")).first()
        return self.append(
            df, label, gather=(avg_rows_per_file or 0) < _MIN_ROWS_PER_FILE
        )

    def marks(self) -> DataFrame:
        """Return each listener's watermark, their latest stored ``play_time``.

        Only commits since the last call are read.
        """

        def update_watermarks(
            previous_watermarks: DataFrame, new_commits: list[Commit]
        ) -> DataFrame:
            return get_latest_watermarks(
                self.read(new_commits)
                .select("listener_id", "play_time")
                .union(previous_watermarks)
            )

        return self._summary(self._marks, update_watermarks)


class DistinctPlaysTable(Table):
    """A deduplicated table of plays, partitioned by week."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.STORED_PLAYS, "play_week")

    def add(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append and return the plays in ``df`` not already in the table, regardless of age.

        ``df`` must have a ``play_time`` column. Only the batch's dates are scanned, so the cost
        scales with the size of the batch rather than the table.
        """
        with cached(deduplicate_plays(df)) as plays:
            candidate_keys = filter_to_batch_dates(self.read(), plays).select(
                *schemas.PLAY_KEY
            )
            # Unlike the anti-join, the semi-join can run in the scan stage when the batch is small.
            existing_keys = null_safe_join(
                candidate_keys, plays, schemas.PLAY_KEY, "semi"
            )
            new_plays = with_date_partitions(
                null_safe_join(plays, existing_keys, schemas.PLAY_KEY, "anti")
            )
            return self.read([self.append(new_plays, label)])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a :class:`History`, or fall back to plain Parquet files and parse their timestamps."""
    history = History(spark, path)
    if history.commits():
        return history.read()
    return with_play_time(landing.TEXT_HISTORY.read(spark, path))
