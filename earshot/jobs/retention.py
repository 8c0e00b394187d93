"""Data retention jobs: erase listeners on request and expire old plays.

Both jobs rewrite the remaining rows without deleting any files. Superseded data stays on disk
until the folders listed by :func:`earshot.sources.tables.unused_folders` are deleted.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import utc_midnight, utc_date
from earshot.operators.joins import null_safe_join, union_all
from earshot.operators.plays import filter_before_date, deduplicate_plays
from earshot.schemas import PLAY_KEY, TRACK_KEY
from earshot.session import materialize_to_parquet
from earshot.sources.archive import Archive
from earshot.sources.csv_log import CsvLog
from earshot.sources.database import DatabaseTable, HistoryDatabase
from earshot.sources.files import Folder
from earshot.sources.history import History
from earshot.sources.tables import (
    DatePartitionedTable,
    Table,
    open_table,
    unused_folders,
)

log = logging.getLogger(__name__)

RETENTION_DAYS = 56
_PLAY_KEY = ["listener_id", "play_time"]
_MONTHLY_COUNT_KEY = ["listener_id", "month_start", *TRACK_KEY]


def forget_listeners(requests: DataFrame, stores: list[str]) -> DataFrame:
    """Erase the requested listeners from the given table folders and their side tables.

    ``stores`` may be any of this library's tables: histories, logs, quarantines, charts, outboxes.
    Returns an audit record per ``store`` and listener, with row counts read back from the store,
    and raises if any of a requested listener's rows remain. Folders that hold old versions are
    logged and must be deleted afterwards.
    """
    spark = requests.sparkSession
    listeners_to_erase = _get_listeners_to_erase(requests)
    for path in stores:
        if not Folder(spark, path).find("commit=*"):
            raise ValueError(f"{path} is not a table, so nobody can be removed from it")
    audit_records = [
        _erase_listeners_from_store(
            table.folder.path, table.read, table.rewrite, listeners_to_erase
        )
        for path in stores
        for table in _find_listener_tables(spark, path)
    ]
    for path in stores:
        for folder in unused_folders(spark, path):
            log.info("an old version is left in %s", folder)
    empty_df = listeners_to_erase.limit(0)
    return union_all(
        audit_records
        or [
            _erase_listeners_from_store("", lambda: empty_df, lambda df: None, empty_df)
        ]
    )


def forget_in_archive(requests: DataFrame, table: str, location: str) -> DataFrame:
    """Rewrite the archive to ``location`` without the requested listeners.

    Returns the audit records. The old location must be deleted afterwards.
    """
    archive = Archive(requests.sparkSession, table)
    return _erase_listeners_from_store(
        table,
        archive.read,
        lambda df: archive.replace(df, location),
        _get_listeners_to_erase(requests),
    )


def forget_in_database(
    requests: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Delete the requested listeners' database rows and watermarks, and return audit records."""
    connection_args = (requests.sparkSession, url, table, properties)
    listeners_to_erase = _get_listeners_to_erase(requests)
    database = DatabaseTable(*connection_args)
    if ("played_at", "string") in database.read().dtypes:
        database = HistoryDatabase(*connection_args)
    return _erase_listeners_from_store(
        table,
        database.read,
        lambda df: database.remove(listeners_to_erase),
        listeners_to_erase,
    )


def expired_counts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of expired play counts by listener, month and track.

    Each run appends rows, so sum the counts when reading.
    """
    schema = (
        "listener_id bigint, month_start date, song_name string, artist_name string"
    )
    return Table(spark, path, f"{schema}, plays bigint", "month_start")


def expire_history(
    spark: SparkSession,
    target: str,
    summary: str,
    as_of: date,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Roll up plays from more than ``days`` days before ``as_of`` by month, then delete them.

    Each listener's latest plays are retained regardless of age because they define the watermark.
    Rows with invalid timestamps are also retained. Plays are staged before they are expired, so
    an interrupted run resumes with exactly the same set. Returns monthly counts of expired and
    retained plays, read back from both tables.
    """
    history = History(spark, target)
    counts_table = expired_counts_table(spark, summary)
    play_schema = (
        "listener_id bigint, song_name string, artist_name string, play_time timestamp"
    )
    staging_table = Table(spark, f"{target}/_due", play_schema)

    def expire_staged_plays(
        get_remaining_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        plays = staging_table.read()
        if not plays.isEmpty():
            counts_table.append(
                _count_monthly_plays(plays), label=str(staging_table.current()[0].label)
            )
            history.rewrite(get_remaining_rows(plays), gather=False)
            staging_table.rewrite(plays.limit(0))

    # Resume any interrupted run. Later loads may have added other old plays, so delete the staged
    # plays by key rather than by cutoff.
    expire_staged_plays(lambda plays: _exclude_plays(history.read(), plays))
    history_df = history.read()
    cutoff_date = as_of - timedelta(days=days)
    old_plays = filter_before_date(history_df, cutoff_date)
    cutoff = utc_midnight(cutoff_date)
    # No play is later than its listener's watermark, so an old play is retained only if it falls
    # exactly on a watermark that is before the cutoff.
    old_watermarks = materialize_to_parquet(
        history.marks().filter(F.col("mark") < cutoff).toDF(*_PLAY_KEY)
    )
    plays_to_expire = deduplicate_plays(
        null_safe_join(old_plays, old_watermarks, _PLAY_KEY, "anti")
    )
    staging_table.replace(
        plays_to_expire,
        label=f"run{max((c.number for c in staging_table.commits()), default=0)}",
    )
    plays_at_watermark = null_safe_join(old_plays, old_watermarks, _PLAY_KEY, "semi")
    expire_staged_plays(
        lambda _: _replace_old_rows(
            history_df, F.col("play_time") < cutoff, plays_at_watermark
        )
    )
    expired_counts = counts_table.read().withColumnRenamed("plays", "expired_plays")
    retained_counts = _count_monthly_plays(
        deduplicate_plays(history.read())
    ).withColumnRenamed("plays", "kept_plays")
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("expired_plays", "kept_plays")
    ]
    return (
        expired_counts.unionByName(retained_counts, allowMissingColumns=True)
        .groupBy(*_MONTHLY_COUNT_KEY)
        .agg(*totals)
    )


def _exclude_plays(df: DataFrame, plays: DataFrame) -> DataFrame:
    """Drop the rows matching ``plays``, anti-joining only rows up to their latest timestamp."""
    (max_micros,) = plays.agg(F.max(F.unix_micros("play_time"))).first()
    is_old = F.unix_micros("play_time") <= max_micros
    return _replace_old_rows(
        df, is_old, null_safe_join(df.filter(is_old), plays, PLAY_KEY, "anti")
    )


def _replace_old_rows(
    df: DataFrame, is_old: Column, retained_df: DataFrame
) -> DataFrame:
    """Replace the rows matching ``is_old`` with ``retained_df``, without shuffling the rest."""
    return df.filter(is_old.isNull() | ~is_old).union(
        retained_df.hint("rebalance", "play_week")
    )


def _count_monthly_plays(plays: DataFrame) -> DataFrame:
    plays_with_month = plays.withColumn(
        "month_start", F.trunc(utc_date("play_time"), "month")
    )
    return plays_with_month.groupBy(*_MONTHLY_COUNT_KEY).agg(
        F.count("*").alias("plays")
    )


def _get_listeners_to_erase(requests: DataFrame) -> DataFrame:
    return materialize_to_parquet(requests.select("listener_id").dropna().distinct())


def _find_listener_tables(
    spark: SparkSession, path: str
) -> Iterator[Table | DatePartitionedTable]:
    """Yield the table at ``path`` and its side tables if they have ``listener_id`` or no data."""
    folder = Folder(spark, path)
    table = (
        CsvLog(spark, path)
        if folder.find("commit=*/*.csv")
        else open_table(spark, path)
    )
    table = table or Table(spark, path, "listener_id bigint")
    if "listener_id" in table.columns:
        yield table
    for side_table in folder.find("_*"):
        yield from _find_listener_tables(spark, f"{folder.path}/{side_table}")


def _erase_listeners_from_store(
    store: str,
    read: Callable[[], DataFrame],
    rewrite: Callable[[DataFrame], None],
    listeners_to_erase: DataFrame,
) -> DataFrame:
    """Erase the listeners from one store, if present, and return row counts before and after."""

    def count_and_check_erased() -> tuple[DataFrame, bool]:
        counts = materialize_to_parquet(read().groupBy("listener_id").count())
        return counts, counts.join(listeners_to_erase, "listener_id", "semi").isEmpty()

    counts_before, is_erased = counts_after, _ = count_and_check_erased()
    if not is_erased:
        rewrite(null_safe_join(read(), listeners_to_erase, ["listener_id"], "anti"))
        counts_after, is_erased = count_and_check_erased()
        if not is_erased:
            raise RuntimeError(f"{store} still has rows of forgotten listeners")
    zero = F.lit(0)
    audit_rows = (
        counts_before.select("listener_id", F.lit(False), "count", zero)
        .union(counts_after.select("listener_id", F.lit(False), zero, "count"))
        .union(listeners_to_erase.select("listener_id", F.lit(True), zero, zero))
        .toDF("listener_id", "forgotten", "rows_before", "rows_after")
    )
    return audit_rows.groupBy(F.lit(store).alias("store"), "listener_id").agg(
        *(F.max(name).alias(name) for name in audit_rows.columns[1:])
    )
