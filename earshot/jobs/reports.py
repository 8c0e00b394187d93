"""Jobs that build and store the weekly reports.

The weekly window has no upper bound unless ``closed`` is set. Set it when rerunning for a past
``as_of``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import week_start
from earshot.jobs.loads import load_history
from earshot.operators import charts, digest
from earshot.operators.charts import CHART_LENGTH
from earshot.operators.plays import (
    WEEK_DAYS,
    filter_before_date,
    deduplicate_plays,
    filter_from_date,
    get_trailing_plays,
    with_play_time,
)
from earshot.session import cached
from earshot.sources.archive import Archive
from earshot.sources.history import History
from earshot.sources.tables import DatePartitionedTable

SENDER = "digest@reports.example"
SUBJECT = "Your weekly listening digest"


def outbox_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of pending messages, partitioned by report date."""
    schema = (
        "listener_id bigint, recipient string, sender string, subject string, body string, "
        "raw string, as_of date"
    )
    return DatePartitionedTable(spark, path, schema, "as_of")


def skipped_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of skipped listeners, partitioned by report date."""
    schema = "listener_id bigint, on_file string, reason string, as_of date"
    return DatePartitionedTable(spark, path, schema, "as_of")


def weekly_charts_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of per-listener charts, partitioned by calendar week."""
    schema = "listener_id bigint, week_start date, chart string, rank int, name string, total bigint"
    return DatePartitionedTable(spark, path, schema, "week_start")


def weekly_chart(
    history: DataFrame,
    chart: str,
    as_of: date,
    days: int = WEEK_DAYS,
    length: int = CHART_LENGTH,
    closed: bool = False,
) -> DataFrame:
    """Rank each listener's top ``songs`` or ``artists`` for the trailing week from the history."""
    plays = get_trailing_plays(history, as_of, days, closed)
    return charts.build_leaderboard(plays, charts.CHART_COLUMNS[chart], length)


def weekly_digests(history: DataFrame, as_of: date, closed: bool = False) -> DataFrame:
    """Render each listener's song and artist charts for the trailing week as digest text."""
    return digest.render_digests(get_trailing_plays(history, as_of, closed=closed))


def load_and_report(
    pages: DataFrame, target: str, quarantine: str, as_of: date
) -> DataFrame:
    """Load ``pages`` into the history, then build each listener's charts for the trailing week."""
    load_history(pages, target, quarantine)
    return charts.build_charts(
        get_trailing_plays(History(pages.sparkSession, target).read(), as_of)
    )


def archive_chart(
    spark: SparkSession,
    table: str,
    chart: str,
    as_of: date,
    display: bool = False,
    closed: bool = False,
) -> DataFrame:
    """Rank each listener's top ``songs`` or ``artists`` for the trailing week from the archive.

    If ``display`` is set, columns are renamed to display labels such as ``Song Count``.
    """
    plays = get_trailing_plays(
        with_play_time(Archive(spark, table).read()), as_of, closed=closed
    )
    return charts.apply_display_labels(
        charts.build_leaderboard(plays, charts.CHART_COLUMNS[chart]), display
    )


def write_outbox(
    history: DataFrame,
    recipients: DataFrame,
    outbox: str,
    skipped: str,
    as_of: date,
    sender: str = SENDER,
    subject: str = SUBJECT,
    closed: bool = False,
) -> DataFrame:
    """Write each listener's weekly digest to the outbox as an encoded e-mail. Nothing is sent.

    Listeners without a valid address are recorded in ``skipped``. A rerun overwrites only the
    partition for its ``as_of`` date.
    """
    spark = history.sparkSession
    messages_table = outbox_table(spark, outbox)
    partition_cols = {"as_of": F.lit(as_of)}
    with cached(
        digest.resolve_recipients(weekly_digests(history, as_of, closed), recipients)
    ) as digests:
        skipped_listeners = digest.get_skipped_listeners(digests).withColumns(
            partition_cols
        )
        messages = digest.build_messages(digests, sender, subject).withColumns(
            partition_cols
        )
        skipped_table(spark, skipped).replace_dates(skipped_listeners, [as_of])
        messages_table.replace_dates(messages, [as_of])
    return messages_table.read().filter(F.col("as_of") == as_of).drop("as_of")


def rebuild_weekly_charts(
    history: DataFrame, target: str, week: date | None = None
) -> DataFrame:
    """Rebuild the stored charts for all calendar weeks, or only the one containing ``week``."""
    partition_dates = []
    if week:
        monday = week - timedelta(days=week.weekday())
        history = filter_before_date(
            filter_from_date(history, monday), monday + timedelta(weeks=1)
        )
        partition_dates = [monday]
    plays = deduplicate_plays(history).withColumn("week_start", week_start("play_time"))
    table = weekly_charts_table(history.sparkSession, target)
    table.replace_dates(
        charts.build_charts(plays, by=["listener_id", "week_start"]), partition_dates
    )
    return table.read()
