"""Scratch copies of a snapshot's stores and feeds, for running jobs that write data."""

import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.jobs.loads import import_history
from earshot.session import is_local_mode, scratch_folder
from earshot.sources import snapshot
from earshot.sources.archive import Archive
from earshot.sources.landing import LandingSource
from earshot.sources.tables import Table, unused_folders


class TrialRun:
    """Scratch paths and setup helpers for one trial run of a job against a snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.root = scratch_folder(spark)
        self.source = f"{self.root}/landed"
        self.target = f"{self.root}/target"
        self.quarantine = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/checkpoint"
        self._copies: list[str] = []

    def copy_history(self) -> str:
        """Initialize the target with the snapshot's history and return its path."""
        import_history(
            snapshot.read_parsed_history(self.spark, self.folder), self.target
        )
        return self.target

    def copy_archive(self) -> str:
        """Register a catalog table over a copy of the snapshot's archive and return its name."""
        archive = self._new_archive()
        archive.create(snapshot.read_archive(self.spark, self.folder), self.target)
        return archive.name

    def register_archive(self) -> str:
        """Register a catalog table over the snapshot's own archive, for jobs that do not append."""
        archive = self._new_archive()
        archive.register(snapshot.get_table_path(self.folder, "play_archive"))
        return archive.name

    def copy_table(self, name: str, df: DataFrame) -> str:
        """Create a scratch table from ``df`` and return its path."""
        table = Table(self.spark, f"{self.root}/{name}", df.schema.toNullable().toDDL())
        self._copies.append(f"{table.folder.path}/{table.append(df).folder}")
        return table.folder.path

    def discard_superseded_copies(self) -> None:
        """Delete the folders written by :meth:`copy_table` that a job has since replaced."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        for copy_path in self._copies:
            if copy_path in unused_folders(self.spark, copy_path.rpartition("/")[0]):
                hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(copy_path)
                hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)

    def embedded_database(self) -> str:
        """Return the JDBC URL of a new Derby database embedded in the driver JVM."""
        if not is_local_mode(self.spark):
            raise ValueError(
                "executors cannot reach an embedded database; pass a JDBC url"
            )
        path = urlparse(self.root).path
        self.spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{path}-derby.log"
        )
        return f"jdbc:derby:{path}/database;create=true"

    def replay(
        self,
        df: DataFrame,
        landing_source: LandingSource,
        order_col: Column,
        job: Callable[..., StreamingQuery],
    ) -> None:
        """Replay ``df`` through a streaming job in two batches.

        Rows are split at the approximate median of ``order_col``, and the job processes all
        available data after each batch lands. The second batch exercises a restart from the
        query's checkpoint.
        """
        (median,) = df.agg(F.percentile_approx(order_col, 0.5, 100)).first()
        in_first_batch = F.coalesce(order_col <= F.lit(median), F.lit(True))
        paths = {
            "source": self.source,
            "target": self.target,
            "checkpoint": self.checkpoint,
        }
        for batch_filter in (in_first_batch, ~in_first_batch):
            landing_source.land(df.filter(batch_filter), self.source)
            job(**paths, drain=True).awaitTermination()

    def _new_archive(self) -> Archive:
        catalog = self.spark.catalog
        database = f"{catalog.currentCatalog()}.{catalog.currentDatabase()}"
        return Archive(self.spark, f"{database}.rehearsal_archive_{uuid.uuid4().hex}")
