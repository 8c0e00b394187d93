"""File-based tables with atomic commits.

A plain Spark append or overwrite that fails midway leaves partial output, and a watermark computed
from it would permanently skip the missing rows. Each write therefore gets its own folder::

    <table>/commit=00000007-append-<label>/[<partition>=<value>/]part-*.parquet

and becomes visible only once it contains an empty ``_COMMITTED`` marker file. This requires no
atomic rename, so it also works on object stores. Files are never modified or deleted, so readers
see a consistent snapshot. Each table supports only one writer at a time.

A write may include a ``label`` as an idempotency key, such as a micro-batch ID. If a completed
commit already has that label, the write is skipped and that commit is returned, so replay is safe.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.operators.joins import null_safe_join
from earshot.session import materialize_to_parquet, under_setting
from earshot.sources.files import Folder

_COMMIT_MARKER = "_COMMITTED"
_APPEND = "append"
_REPLACE = "replace"
_COMPACT = "fold"
_DATES = "dates"
# Concurrent output writers let a task skip sorting its rows by partition before writing.
_MAX_WRITERS_CONFIG = "spark.sql.maxConcurrentOutputFileWriters", "32"


class Commit(NamedTuple):
    """A single write to a table."""

    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"commit={self.number:08d}-{self.kind}-{self.label}"

    @classmethod
    def of(cls, path: str) -> "Commit":
        """Parse the commit from a path relative to the table root."""
        number, kind, label = path.split("/")[0].removeprefix("commit=").split("-", 2)
        return cls(int(number), kind, label)


class _CommitLog:
    """Base class that writes and lists commits. Subclasses decide which ones are active."""

    file_format = "parquet"
    options: Mapping[str, str] = {"compression": "zstd"}

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition = partition
        self.columns = StructType.fromDDL(schema).names

    def commits(self) -> list[Commit]:
        """List completed commits, oldest first. The list is empty if the table does not exist."""
        return _list_completed_commits(self.folder)

    def _labelled(self, label: str) -> Commit | None:
        return (
            next((c for c in self.commits() if c.label == label), None)
            if label
            else None
        )

    def _last_label(self) -> str:
        """Return the latest label. Rewrites reuse it so stream replay needs no older commit."""
        return next(
            (commit.label for commit in reversed(self.commits()) if commit.label), ""
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, relative to the table root."""
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.format(self.file_format).schema(
            f"{self.schema}, commit string"
        )
        reader = reader.options(basePath=self.folder.path, **self.options)
        return reader.load([f"{self.folder.path}/{name}" for name in folders]).select(
            *self.columns
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        replaced_partitions: Iterable = (),
        gather: bool = True,
    ) -> Commit:
        """Write the next commit and mark it complete. Numbers of failed attempts are not reused.

        If ``gather`` is true, rows of a partitioned table are rebalanced before writing.
        """
        entries = self.folder.find("[!_.]*")
        if not all(entry.startswith("commit=") for entry in entries):
            raise ValueError(
                f"{self.folder.path} holds other files, which a table would hide"
            )
        number = max((Commit.of(entry).number for entry in entries), default=0) + 1
        commit = Commit(number, kind, label)
        df = df.select(*self.columns).to(StructType.fromDDL(self.schema))
        if self.partition and gather:
            # Rebalancing coalesces small partitions and splits large ones. Files that span few
            # dates also have min/max statistics narrow enough for data skipping.
            rebalance_column = (
                "play_date" if "play_date" in self.columns else self.partition
            )
            df = df.hint("rebalance", rebalance_column)
        with (
            nullcontext(df) if gather else under_setting(df, *_MAX_WRITERS_CONFIG)
        ) as output_df:
            writer = (
                output_df.write.partitionBy(self.partition)
                if self.partition
                else output_df.write
            )
            writer.save(
                f"{self.folder.path}/{commit.folder}", self.file_format, **self.options
            )
        for value in replaced_partitions:
            self.folder.make_folder(f"{commit.folder}/{self.partition}={value}")
        self.folder.touch(f"{commit.folder}/{_COMMIT_MARKER}")
        return commit


class Table(_CommitLog):
    """A table that supports appends and full overwrites."""

    def current(self) -> list[Commit]:
        """Return the active commits that make up the current snapshot."""
        return _get_active_commits(self.commits())

    def read(self, commits: Iterable[Commit] | None = None) -> DataFrame:
        """Read the current snapshot, or only the rows written by the given commits."""
        return self._scan(
            [c.folder for c in (self.current() if commits is None else commits)]
        )

    def append(self, df: DataFrame, label: str = "", gather: bool = True) -> Commit:
        """Append ``df`` atomically.

        Pass ``gather=False`` to skip rebalancing if each task has enough rows for large files.
        """
        return self._labelled(label) or self._write(df, _APPEND, label, gather=gather)

    def replace(self, df: DataFrame, label: str = "") -> Commit:
        """Overwrite the table with ``df``, which may be derived from the current snapshot."""
        return self._labelled(label) or self._write(df, _REPLACE, label)

    def rewrite(self, df: DataFrame, gather: bool = True) -> None:
        """Like :meth:`replace`, but reuse the latest label so all earlier commits are obsolete."""
        self._write(df, _REPLACE, self._last_label(), gather=gather)

    def fold(self) -> None:
        """Compact appends since the last compaction into one commit. No row is compacted twice."""
        appends = [commit for commit in self.current() if commit.kind == _APPEND]
        if len(appends) > 1:
            self._write(self.read(appends), _COMPACT, self._last_label())

    def _summary(
        self,
        summary_table: "Table",
        update: Callable[[DataFrame, list[Commit]], DataFrame],
    ) -> DataFrame:
        """Return a summary of the table, refreshed incrementally from new commits by ``update``.

        The summary is labelled with the number of the last commit it covers. It uses only
        completed commits, so a failure can leave it behind the table but never ahead of it.
        """
        last_processed = int(summary_table._last_label() or 0)
        new_commits = [
            commit for commit in self.current() if commit.number > last_processed
        ]
        if new_commits:
            previous_df = summary_table.read(
                [] if new_commits[0].kind == _REPLACE else None
            )
            summary_table.replace(
                update(previous_df, new_commits), label=str(new_commits[-1].number)
            )
        return summary_table.read()


class MergeOnReadTable(Table):
    """An unpartitioned table that applies an order-independent, idempotent ``merge`` on read.

    Updates are appended, then compacted once they outnumber the base rows, so the amortized cost
    of an update is proportional to its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def read(self, commits: Iterable[Commit] | None = None) -> DataFrame:
        """Read and merge the current snapshot, or only the given commits."""
        return self._merge(super().read(commits))

    def update(self, df: DataFrame, label: str = "") -> None:
        """Merge ``df`` into the table."""
        self.append(df, label)
        base, *updates = self.current()
        if updates and super().read(updates).count() > super().read([base]).count():
            self.rewrite(self.read())


class DatePartitionedTable(_CommitLog):
    """A date-partitioned table whose partitions are overwritten independently."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        super().__init__(spark, path, schema, partition)

    def read(self) -> DataFrame:
        """Read the latest committed version of each partition."""
        return self._scan(list(_get_latest_partitions(self.folder).values()))

    def replace_dates(
        self, df: DataFrame, dates: Iterable = (), label: str = ""
    ) -> Commit:
        """Overwrite the partitions in ``df``, plus any in ``dates`` even if they become empty."""
        return self._write(df, _DATES, label, dates)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, making all earlier commits obsolete."""
        self.replace_dates(df, _get_latest_partitions(self.folder), self._last_label())


class KeyedTable(DatePartitionedTable):
    """A table with one row per key. Upserts rewrite only the affected date partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: str,
    ):
        super().__init__(spark, path, schema, partition)
        self._key = key

    def upsert(self, changes_df: DataFrame, label: str = "") -> None:
        """Insert ``changes_df``, replacing existing rows with matching keys.

        A row with ``removed`` set to true is a tombstone and only deletes. Moving a row to another
        date requires a tombstone in its old partition.
        """
        if self._labelled(label):
            return
        changes_df = materialize_to_parquet(changes_df)
        date_rows = (
            changes_df.select(F.col(self.partition).cast("string")).distinct().collect()
        )
        affected_dates = [value for (value,) in date_rows]
        partition_paths = _get_latest_partitions(self.folder)
        existing_df = self._scan(
            [
                partition_paths[value]
                for value in affected_dates
                if value in partition_paths
            ]
        )
        unchanged_df = null_safe_join(
            existing_df, changes_df.select(*self._key), self._key, "anti"
        )
        upserts_df = (
            changes_df.filter(~F.col("removed"))
            if "removed" in changes_df.columns
            else changes_df
        )
        self.replace_dates(
            unchanged_df.union(upserts_df.select(*self.columns)), affected_dates, label
        )


def unused_folders(spark: SparkSession, target: str) -> list[str]:
    """List the folders of a table and its side tables that are safe to delete.

    These are failed writes and superseded commits and partitions. Delete them only after active
    readers finish. The last labelled commit is always excluded, since a stream may still replay it.
    """
    folder = Folder(spark, target)
    completed = _list_completed_commits(folder)
    latest_partitions = set(_get_latest_partitions(folder).values())
    retained = {
        commit for commit in _get_active_commits(completed) if commit.kind != _DATES
    }
    retained.update(
        commit for commit in map(Commit.of, latest_partitions) if commit.kind == _DATES
    )
    retained.update([commit for commit in completed if commit.label][-1:])
    names = [
        commit.folder
        for commit in map(Commit.of, folder.find("commit=*"))
        if completed and commit < completed[-1] and commit not in retained
    ]
    superseded = set(folder.find(f"commit=*-{_DATES}-*/*=*")) - latest_partitions
    names += [name for name in superseded if Commit.of(name) in retained]
    unused = [f"{folder.path}/{name}" for name in sorted(names)]
    for side_table in folder.find("_*"):
        unused += unused_folders(spark, f"{folder.path}/{side_table}")
    return unused


def open_table(spark: SparkSession, path: str) -> Table | DatePartitionedTable | None:
    """Open a Parquet table, inferring its schema and partitioning. Return None if there is none."""
    folder = Folder(spark, path)
    for commit in reversed(_list_completed_commits(folder)):
        partition_files = folder.find(f"{commit.folder}/*=*/*.parquet")
        if partition_files or folder.find(f"{commit.folder}/*.parquet"):
            fields = spark.read.parquet(f"{folder.path}/{commit.folder}").dtypes
            # An all-null partition column is inferred as void; such columns are dates.
            schema = ", ".join(
                f"{name} {dtype.replace('void', 'date')}" for name, dtype in fields
            )
            partition = fields[-1][0] if partition_files else None
            return (DatePartitionedTable if commit.kind == _DATES else Table)(
                spark, path, schema, partition
            )
    return None


def _list_completed_commits(folder: Folder) -> list[Commit]:
    return [Commit.of(path) for path in folder.find(f"commit=*/{_COMMIT_MARKER}")]


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Drop superseded commits: everything before an overwrite, and appends before a compaction."""
    active = []
    for commit in commits:
        if commit.kind in (_REPLACE, _COMPACT):
            active = [
                c for c in active if commit.kind == _COMPACT and c.kind != _APPEND
            ]
        active.append(commit)
    return active


def _get_latest_partitions(folder: Folder) -> dict[str, str]:
    """Map each partition value to its folder in the latest completed commit that contains it."""
    completed = set(_list_completed_commits(folder))
    paths = [
        path for path in folder.find("commit=*/*=*") if Commit.of(path) in completed
    ]
    return {path.rpartition("=")[2]: path for path in paths}
