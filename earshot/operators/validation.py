"""Validate that each batch is non-empty and that its key, the ``played_at`` string, is unique."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.feed import item_count
from earshot.schemas import PAGE_KEY
from earshot.session import checkpoint

log = logging.getLogger(__name__)

OK = "ok"
EMPTY = "empty"
DUPLICATE_KEY = "duplicate_key"


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate ``played_at`` strings."""


def with_status(pages: DataFrame) -> DataFrame:
    """Add ``item_count``, ``duplicate_keys`` and ``status`` to each page, without a shuffle.

    Keys are compared as strings, using null-safe equality.
    """
    duplicates = F.filter(
        "keys", lambda key, i: (i > 0) & key.eqNullSafe(F.get("keys", i - 1))
    )
    status = (
        F.when(F.col("item_count") == 0, EMPTY)
        .when(F.col("duplicate_keys") > 0, DUPLICATE_KEY)
        .otherwise(OK)
    )
    return (
        pages.withColumn("keys", F.sort_array("items.played_at"))
        .withColumn("item_count", item_count())
        .withColumn(
            "duplicate_keys",
            F.coalesce(F.array_size(F.array_distinct(duplicates)), F.lit(0)),
        )
        .withColumn("status", status)
        .drop("keys")
    )


def validate(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Report each distinct page's item count, duplicate key count and status.

    Empty pages only log a warning. If ``strict``, duplicate keys raise :class:`DuplicateKeyError`.
    """
    status_df = with_status(pages).select(
        *PAGE_KEY, "item_count", "duplicate_keys", "status"
    )
    report = checkpoint(status_df.distinct())
    has_duplicates = F.col("status") == DUPLICATE_KEY
    summary = report.agg(
        F.count_if(F.col("status") == EMPTY).alias("empty"),
        F.count_if(has_duplicates).alias("broken"),
        F.min(F.when(has_duplicates, F.struct(*PAGE_KEY))).alias("example"),
    ).first()
    if summary.empty:
        log.warning("batches that hold no plays: %d", summary.empty)
    if strict and summary.broken:
        raise DuplicateKeyError(
            f"batches that repeat a played_at: {summary.broken}, such as page "
            f"{summary.example.page_seq} of listener {summary.example.listener_id}"
        )
    return report
