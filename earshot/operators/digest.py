"""Weekly digest e-mails rendered from each listener's artist and song charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.mail import encode_message, usable_address
from earshot.operators.charts import (
    ARTISTS,
    CHART_LENGTH,
    SONGS,
    explode_chart_entries,
    build_leaderboard,
)

# Heading and line template for each digest section, in display order.
_SECTION_TEMPLATES = {
    ARTISTS: ("ARTISTS", "%s. %s with %s songs played"),
    SONGS: ("SONGS", "%s. %s with %s listens"),
}


def render_digests(plays: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """Render a digest ``body`` for each listener with at least one play.

    Null names are omitted, but both headings are always rendered. Only the rows of the two charts
    are collected per listener, never the raw plays.
    """
    charts = build_leaderboard(
        explode_chart_entries(plays), "name", length, ["listener_id", "chart"]
    )
    entry = F.when(
        F.col("name").isNotNull(), F.struct("chart", "rank", "name", "total")
    )
    listener_entries = charts.groupBy("listener_id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return listener_entries.select(
        "listener_id",
        F.concat_ws("\n\n", *map(_render_section, _SECTION_TEMPLATES)).alias("body"),
    )


def resolve_recipients(digests: DataFrame, recipients: DataFrame) -> DataFrame:
    """Add each digest's validated ``recipient``, or a ``reason`` if it is missing or invalid."""
    raw_address = F.col("on_file")
    reason = F.when(raw_address.isNull(), "no_address").when(
        F.col("recipient").isNull(), "unusable_address"
    )
    return (
        digests.join(
            recipients.withColumnRenamed("recipient", "on_file"), "listener_id", "left"
        )
        .withColumn("recipient", usable_address(raw_address))
        .withColumn("reason", reason)
    )


def build_messages(resolved_digests: DataFrame, sender: str, subject: str) -> DataFrame:
    """Build a message, encoded in ``raw``, for each digest that has a recipient."""
    return resolved_digests.filter(F.col("recipient").isNotNull()).select(
        "listener_id",
        "recipient",
        F.lit(sender).alias("sender"),
        F.lit(subject).alias("subject"),
        "body",
        encode_message(F.col("recipient"), sender, subject, F.col("body")).alias("raw"),
    )


def get_skipped_listeners(resolved_digests: DataFrame) -> DataFrame:
    """Return listeners without a valid recipient, with their stored address and skip reason."""
    return resolved_digests.filter(F.col("recipient").isNull()).select(
        "listener_id", "on_file", "reason"
    )


def _render_section(chart: str) -> Column:
    heading, template = _SECTION_TEMPLATES[chart]
    lines = F.transform(
        F.filter("entries", lambda entry: entry["chart"] == chart),
        lambda entry: F.format_string(
            template, entry["rank"], entry["name"], entry["total"]
        ),
    )
    return F.concat_ws("\n", F.lit(heading), lines)
