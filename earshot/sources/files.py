"""Minimal file system operations for tables, on any storage that Spark supports."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._storage = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob. The folder need not exist."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        depth = pattern.count("/") + 1
        statuses = self._storage.globStatus(
            self._hadoop_path(f"{escaped_root}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def make_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._storage.mkdirs(self._hadoop_path(f"{self.path}/{name}"))

    def touch(self, name: str) -> None:
        """Create an empty file in this folder, failing if it already exists."""
        self._storage.create(self._hadoop_path(f"{self.path}/{name}"), False).close()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._storage.makeQualified(self._hadoop_path(self.path)).toString()
