"""Jobs that load polled plays into the history, a database, the archive and the CSV log."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import feed, log_records, marks, validation
from earshot.operators.joins import null_safe_join
from earshot.operators.plays import (
    filter_from_batch_start,
    merge_with_source_flags,
    with_play_time,
)
from earshot.schemas import PAGE_KEY, PLAY_KEY, TRACK_KEY
from earshot.session import cached, materialize_to_parquet
from earshot.sources import landing
from earshot.sources.archive import AppendResult, Archive
from earshot.sources.csv_log import CsvLog, read_listener_files
from earshot.sources.database import CONNECTIONS, DatabaseTable, HistoryDatabase
from earshot.sources.history import History
from earshot.sources.quarantine import (
    Quarantine,
    build_log_rejects,
    build_response_rejects,
    build_item_rejects,
    build_invalid_time_rejects,
)
from earshot.sources.tables import Table

log = logging.getLogger(__name__)

_IMPORT = "import"
_LEDGER_SCHEMA = (
    "listener_id bigint, page_seq bigint, mark_before timestamp, offered int, unreadable int, "
    "appended int, dropped int, mark_after timestamp"
)


def import_history(history: DataFrame, target: str) -> None:
    """Initialise a history from existing rows, including duplicates and invalid timestamps.

    A history is imported only once; importing into it again is a no-op.
    """
    History(history.sparkSession, target).append_in_bulk(history, _IMPORT)


def ingest(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load JSON pages from a landing folder into the history."""
    return load_history(landing.PAGES.read(spark, source), target, quarantine)


def load_history(pages: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Append items newer than their listener's watermark (the latest stored play).

    The pages are loaded as one batch, so plays from overlapping pages are not deduplicated.
    If the target does not exist yet, every valid item is appended.
    """
    spark = pages.sparkSession
    history = History(spark, target)
    with cached(feed.flatten_with_play_time(pages.select(*PAGE_KEY, "items"))) as items:
        Quarantine(spark, quarantine).add(build_item_rejects(items))
        return history.read(
            [history.append(marks.filter_new_rows(items, history.marks()))]
        )


def catch_up(pages: DataFrame, target: str, ledger: str, quarantine: str) -> DataFrame:
    """Load a backlog of pages as if each were a separate run, and record each in the ledger.

    The ledger is written first and keeps a page's first entry. If it were written second, a retry
    after a failure between the writes would see the advanced watermarks and record every play as
    dropped.
    """
    spark = pages.sparkSession
    history = History(spark, target)
    ledger_table = Table(spark, ledger, _LEDGER_SCHEMA)
    with cached(
        marks.with_running_watermark(pages, history.marks())
    ) as watermarked_pages:
        ledger_table.append(
            marks.build_load_audit(watermarked_pages).join(
                ledger_table.read(), list(PAGE_KEY), "anti"
            )
        )
        append_after_watermark(
            watermarked_pages, history, Quarantine(spark, quarantine)
        )
    return ledger_table.read()


def append_after_watermark(
    watermarked_pages: DataFrame,
    history: History,
    quarantine: Quarantine,
    label: str = "",
) -> None:
    """Append items newer than their page's watermark (the ``mark`` column)."""
    items = feed.flatten_with_play_time(watermarked_pages)
    quarantine.add(build_item_rejects(items), label)
    history.append(marks.filter_past_watermark(items), label)


def read_responses(responses: DataFrame, quarantine: str) -> DataFrame:
    """Flatten raw responses, oldest item first, and quarantine those that are not pages."""
    parsed = feed.parse_responses(responses)
    reject_reason = F.when(F.col("items").isNull(), F.col("outcome"))
    Quarantine(responses.sparkSession, quarantine).add(
        build_response_rejects(parsed, reject_reason)
    )
    return feed.flatten(parsed, oldest_first=True).select(
        "payload_id",
        F.col("pos").alias("row_index"),
        "listener_id",
        *TRACK_KEY,
        "played_at"
    )


def load_responses(responses: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Parse and validate raw responses, then deduplicate and append their new plays.

    A response is rejected entirely if it is not a page, is empty or has duplicate timestamp
    strings. Each play is attributed to the first accepted response that contains it.
    """
    spark = responses.sparkSession
    history = History(spark, target)
    reject_reason = F.when(F.col("items").isNull(), F.col("outcome")).when(
        F.col("status") != validation.OK, F.col("status")
    )
    validated = validation.with_status(feed.parse_responses(responses)).select(
        "payload_id",
        "listener_id",
        reject_reason.alias("reason"),
        F.when(reject_reason.isNull(), F.col("items")).alias("items"),
        F.when(reject_reason.isNotNull(), F.col("payload")).alias("payload"),
    )
    with cached(validated):
        items = feed.flatten_with_play_time(validated)
        response_rejects = build_response_rejects(validated, F.col("reason"))
        invalid_time_rejects = build_invalid_time_rejects(
            items, "responses", "payload_id"
        )
        Quarantine(spark, quarantine).add(response_rejects.union(invalid_time_rejects))
        new_plays = (
            marks.filter_new_rows(items, history.marks())
            .groupBy(*PLAY_KEY)
            .agg(F.min(F.struct("payload_id", "pos", "played_at")).alias("first"))
            .select(*PLAY_KEY, "first.*")
        )
        return history.read([history.append(new_plays)])


def load_database(
    pages: DataFrame,
    url: str,
    table: str,
    quarantine: str,
    properties: Mapping[str, str] | None = None,
    readers: int = CONNECTIONS,
    writers: int = CONNECTIONS,
) -> DataFrame:
    """Insert new plays from each listener's latest page into a database table.

    ``readers`` and ``writers`` are JDBC connection counts. Returns the full table after the load.
    """
    spark = pages.sparkSession
    database = HistoryDatabase(spark, url, table, properties, readers, writers)
    with cached(feed.flatten_with_play_time(feed.get_latest_pages(pages))) as items:
        Quarantine(spark, quarantine).add(build_item_rejects(items))
        database.append(
            materialize_to_parquet(marks.filter_new_rows(items, database.marks()))
        )
    return database.read()


def sync_warehouse(
    history: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    readers: int = CONNECTIONS,
    writers: int = CONNECTIONS,
) -> AppendResult:
    """Append history plays that are missing from a warehouse archive table, and count them.

    Only listeners already in the warehouse are synced. No watermark is used, so older gaps are
    backfilled too, and a retry after a failure appends only the remaining plays.
    """
    warehouse = DatabaseTable(
        history.sparkSession, url, table, properties, readers, writers
    )
    archived = materialize_to_parquet(warehouse.read().toDF(*PLAY_KEY))
    eligible_plays = null_safe_join(
        history, archived.select("listener_id").distinct(), ["listener_id"], "semi"
    )
    missing_plays = merge_with_source_flags(
        stored=eligible_plays, archived=archived
    ).filter(~F.col("archived"))
    new_rows = materialize_to_parquet(
        missing_plays.select(*PLAY_KEY).withColumnRenamed("play_time", "played_at")
    )
    result = AppendResult(warehouse.append(new_rows), new_rows)
    log.info("wrote %d rows to %s", result.rows_written, table)
    return result


def load_archive(pages: DataFrame, table: str, quarantine: str) -> AppendResult:
    """Append items at or after their listener's latest archived play, and count them.

    The watermark is inclusive, so a song that shares the boundary timestamp is never lost. The
    trade-off is that the boundary play is stored again; reports and compaction deduplicate it.
    """
    spark = pages.sparkSession
    archive = Archive(spark, table)
    with cached(feed.flatten_with_play_time(pages.select(*PAGE_KEY, "items"))) as items:
        Quarantine(spark, quarantine).add(build_item_rejects(items))
        # A watermark older than the whole batch filters nothing, so older plays can be skipped.
        recent_plays = filter_from_batch_start(with_play_time(archive.read()), items)
        new_plays = marks.filter_new_rows(
            items, marks.get_latest_watermarks(recent_plays), inclusive=True
        )
        result = archive.append(new_plays.withColumn("played_at", F.col("play_time")))
    log.info("wrote %d rows to %s", result.rows_written, table)
    return result


def read_log(raw_log: DataFrame, quarantine: str) -> DataFrame:
    """Parse a raw CSV log into typed records and quarantine the invalid ones."""
    parsed = log_records.parse_records(raw_log)
    Quarantine(raw_log.sparkSession, quarantine).add(build_log_rejects(parsed))
    return log_records.filter_valid_records(parsed)


def import_log(raw_log: DataFrame, target: str) -> None:
    """Initialise a CSV log from unmodified raw records. A log is imported only once."""
    CsvLog(raw_log.sparkSession, target).append(raw_log, _IMPORT)


def import_log_files(spark: SparkSession, source: str, target: str) -> None:
    """Initialise a CSV log from one four-field CSV file per listener.

    ``source`` uses the layout ``listener_id=<id>/<name>.csv``. Headers and malformed records are
    kept, and every reader skips them until the log is repaired.
    """
    import_log(read_listener_files(spark, source), target)


def load_log(pages: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Append items newer than their listener's last log record as a new batch.

    The last record is not necessarily the latest play, so reloading the same pages can create
    duplicates.
    """
    spark = pages.sparkSession
    csv_log = CsvLog(spark, target)
    watermarks = csv_log.tails()
    next_batch_id = watermarks.agg(
        F.coalesce(F.max("last_batch") + 1, F.lit(0))
    ).scalar()
    with cached(feed.flatten_with_row_index(pages)) as items:
        Quarantine(spark, quarantine).add(build_item_rejects(items))
        batch = marks.filter_new_rows(items, watermarks).withColumn(
            "batch_id", next_batch_id
        )
        sorted_batch = batch.sortWithinPartitions("listener_id", "row_index")
        return csv_log.records(
            [csv_log.append(log_records.serialize_records(sorted_batch))]
        )
