"""Runner for streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from earshot.operators.feed import POLL_INTERVAL
from earshot.session import cached


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    drain: bool,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each cached micro-batch and a commit label.

    Spark may replay the last batch on restart. The label stays the same, so tables that already
    committed the batch skip it. The label includes the query ID because batch IDs restart from
    zero with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df):
            write_batch(batch_df, f"{query_id}-{batch_id}")

    trigger_interval = f"{int(POLL_INTERVAL.total_seconds())} seconds"
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(
            **(
                {"availableNow": True}
                if drain
                else {"processingTime": trigger_interval}
            )
        )
        .start()
    )
