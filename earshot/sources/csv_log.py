"""Storage and readers for the CSV play log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.csv_records import split_into_records
from earshot.operators.log_records import FIELDS, parse_records, filter_valid_records
from earshot.operators.marks import get_log_tail_watermarks
from earshot.operators.ordered import preceding_rows_window
from earshot.sources import landing
from earshot.sources.tables import Commit, Table

_TAILS_SCHEMA = (
    "listener_id bigint, last struct<batch_id: bigint, row_index: bigint, play_time: timestamp>,"
    " mark timestamp, last_batch bigint"
)
_TRAILING_TIMESTAMP_PATTERN = r',"?\d{4}-\d\d-\d\dT[\d:.+\-Z]+"?\r?\z'


class CsvLog(Table):
    """Records of ``index,song,artist,time``, each as it was written, damaged or not.

    They are kept in headerless UTF-8 CSV files, as one quoted field after their listener and
    batch. A folder per listener would mean millions of tiny files, and a bare record with an
    unclosed quote would swallow its neighbours.
    """

    file_format = "csv"
    options = {
        "header": "false",
        "encoding": "UTF-8",
        # RFC 4180 quoting: quotes are doubled and backslashes are literal.
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Distinguish null records from empty strings.
        "nullValue": r"\N",
        # Titles may contain line breaks, which Spark rewrites with any other line separator.
        "multiLine": "true",
        "lineSep": "\n",
        # Multiline CSV files are not splittable, so keep each small enough for one task.
        "maxRecordsPerFile": "1000000",
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.PLAY_LOG)
        self._tails = Table(spark, f"{path}/_tails", _TAILS_SCHEMA)

    def records(self, commits: Iterable[Commit] | None = None) -> DataFrame:
        """Return the parsed fields of valid records. Empty names are read as null."""
        return filter_valid_records(parse_records(self.read(commits)))

    def tails(self) -> DataFrame:
        """Return the log's tail watermarks (see :func:`get_log_tail_watermarks`).

        Only commits since the last call are parsed.
        """

        def update_tails(
            previous_tails: DataFrame, new_commits: list[Commit]
        ) -> DataFrame:
            # Expand each tail into its last valid record and a placeholder for the last batch.
            last_valid = previous_tails.select("listener_id", "last.*")
            last_batch = previous_tails.select(
                "listener_id", "last_batch", F.lit(None), F.lit(None)
            )
            new_records = parse_records(self.read(new_commits)).select(
                *last_valid.columns
            )
            return get_log_tail_watermarks(
                new_records.union(last_valid).union(last_batch)
            )

        return self._summary(self._tails, update_tails)


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from a :class:`CsvLog`, falling back to plain Parquet files."""
    csv_log = CsvLog(spark, path)
    return csv_log.read() if csv_log.commits() else landing.RAW_LOG.read(spark, path)


def read_listener_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from logs kept as one file per listener: ``listener_id=<id>/<name>.csv``.

    A damaged record ends with its line, so it costs only itself. A file's order is all that says
    which record came last, so every line that ends in a time closes a batch.
    """
    lines = spark.read.schema("value string, listener_id bigint").text(
        path, lineSep="\n"
    )
    line_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    batch_end_count = F.count_if(F.col("value").rlike(_TRAILING_TIMESTAMP_PATTERN))
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    records = F.explode(split_into_records(F.col("text"), len(FIELDS))).alias(
        "csv_line"
    )
    return (
        lines.withColumn("place", line_position)
        .withColumn(
            "batch_id",
            batch_end_count.over(preceding_rows_window(["listener_id"], ["place"])),
        )
        .groupBy("listener_id", "batch_id")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .select("listener_id", "batch_id", records)
    )
