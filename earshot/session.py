"""Spark session setup, shared scratch space, and caching and checkpointing helpers."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resource sizing to the cluster config."""
    defaults = {
        "spark.app.name": "earshot",
        "spark.sql.session.timeZone": "UTC",
        # Unlike the default INT96, this type has statistics that let scans skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Let AQE coalesce small shuffle partitions in cached plans, as it does elsewhere.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.ui.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(overrides or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="earshot-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/earshot-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, for reuse or to truncate lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back.

    This has slightly more startup overhead than :func:`checkpoint`, but the output is compressed,
    supports column pruning, and lets downstream joins be planned from its actual size instead of
    an inherited estimate.
    """
    path = scratch_folder(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def cleanup_shuffles(rows: DataFrame) -> None:
    """Remove the shuffle files for ``rows``. Call this after collecting or checkpointing.

    Otherwise the files stay on executor disks until garbage collection triggers their cleanup.
    """
    rows.rdd.cleanShuffleDependencies(blocking=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context, e.g. to write them to multiple sinks.

    Lineage is preserved, so partitions on a lost executor can be recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def under_setting(rows: DataFrame, name: str, value: str) -> Iterator[DataFrame]:
    """Yield ``rows`` in a copy of their session with one config override, isolated from other jobs."""
    spark = rows.sparkSession
    view_name = f"earshot_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, conf_value in {**spark.conf.getAll, name: value}.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, conf_value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
