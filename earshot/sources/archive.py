"""The play archive: a catalog table that stores ``played_at`` as a timestamp."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.functions.times import week_start
from earshot.session import materialize_to_parquet
from earshot.sources.files import Folder

_WEEK_COLUMN = "play_week"


class AppendResult(NamedTuple):
    """The row count and the rows written by an append."""

    rows_written: int
    rows: DataFrame


class Archive:
    """An archive table in any catalog, identified as ``catalog.database.table``.

    A table with a ``play_week`` column, such as one made by :meth:`create`, is partitioned by
    that column, so loads and charts scan only recent partitions.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def create(self, df: DataFrame, location: str) -> None:
        """Create an external Parquet table from ``df``, partitioned by week."""
        writer = _rebalance_by_week(df).write.partitionBy(_WEEK_COLUMN)
        writer.saveAsTable(self.name, "parquet", path=self._uri(location))

    def register(self, location: str) -> None:
        """Register an external table over existing unpartitioned Parquet files."""
        schema = StructType.fromDDL(schemas.PLAY_ARCHIVE)
        self.spark.catalog.createTable(
            self.name, self._uri(location), "parquet", schema
        )

    def read(self) -> DataFrame:
        """Read all archived rows."""
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> AppendResult:
        """Append ``df``, materializing it first because it may depend on this table."""
        new_rows = materialize_to_parquet(
            df.select(*StructType.fromDDL(schemas.PLAY_ARCHIVE).names)
        )
        columns = self.read().columns
        (_rebalance_by_week(new_rows) if _WEEK_COLUMN in columns else new_rows).select(
            *columns
        ).write.insertInto(self.name)
        return AppendResult(new_rows.count(), new_rows)

    def replace(self, df: DataFrame, location: str) -> None:
        """Replace a Parquet table's contents with ``df`` by pointing it at a new location.

        The switch is one catalog update per table or weekly partition, so an interruption leaves
        each with either its old or its new rows. The old files are not deleted.
        """
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESC EXTENDED {self.name}").collect()
        }
        if details.get("Provider", "").lower() != "parquet" or "Num Buckets" in details:
            raise ValueError(
                f"{self.name} is not a plain Parquet table and cannot be moved"
            )
        folder = Folder(self.spark, location)
        if "# Partition Information" not in details:
            df.write.parquet(location)
            self._move("", location)
        elif _WEEK_COLUMN in details:
            _rebalance_by_week(df).write.partitionBy(_WEEK_COLUMN).parquet(location)
            for (partition,) in self.spark.sql(
                f"SHOW PARTITIONS {self.name}"
            ).collect():
                folder.make_folder(partition)
                self._move(
                    f"PARTITION ({_WEEK_COLUMN} = '{partition.split('=')[1]}')",
                    f"{folder.path}/{partition}",
                )
            self._move("", location)
        else:
            raise ValueError(
                f"{self.name} is not partitioned by {_WEEK_COLUMN} and cannot be moved"
            )
        self.spark.catalog.refreshTable(self.name)

    def _move(self, partition_spec: str, location: str) -> None:
        escaped_uri = self._uri(location).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"ALTER TABLE {self.name} {partition_spec} SET LOCATION '{escaped_uri}'"
        )

    def _uri(self, location: str) -> str:
        """Qualify ``location``, since the catalog resolves relative paths against its warehouse."""
        return Folder(self.spark, location).qualified()


def _rebalance_by_week(df: DataFrame) -> DataFrame:
    return df.withColumn(_WEEK_COLUMN, week_start("played_at")).hint(
        "rebalance", _WEEK_COLUMN
    )
