"""Landing zones where collectors write raw data for batch and streaming ingestion."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas


@dataclass(frozen=True)
class LandingSource:
    """The file format, schema and options of a landing zone dataset."""

    file_format: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all files in a landing folder."""
        return spark.read.load(path, self.file_format, self.schema, **self.options)

    def stream(
        self, spark: SparkSession, path: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive, oldest first, limiting each trigger to ``batch_bytes``."""
        rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return spark.readStream.load(
            path, self.file_format, self.schema, **self.options, **rate_limit_options
        )

    def land(self, df: DataFrame, path: str) -> None:
        """Append ``df`` to a landing folder as new files."""
        df.write.options(**self.options).save(path, self.file_format, "append")


_JSON_LINES_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    # Fail on a malformed page, since skipping it would let the watermark advance past its plays.
    "mode": "FAILFAST",
}

PAGES = LandingSource("json", schemas.FEED_PAGES, _JSON_LINES_OPTIONS)
RESPONSES = LandingSource("parquet", schemas.FEED_PAYLOADS)
TEXT_HISTORY = LandingSource("parquet", schemas.PLAY_HISTORY)
ARCHIVED_PLAYS = LandingSource("parquet", schemas.PLAY_ARCHIVE)
RAW_LOG = LandingSource("parquet", schemas.PLAY_LOG)
RECIPIENTS = LandingSource("parquet", schemas.RECIPIENTS)
ERASURE_REQUESTS = LandingSource("parquet", schemas.ERASURE_REQUESTS)
