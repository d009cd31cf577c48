"""A versioned snapshot table on plain Parquet.

Each run writes a complete new version to ``<root>/version=<n>``; a version
counts only once Spark's ``_SUCCESS`` marker is present, so a crashed run is
ignored: the next run reads the last complete version and writes past the
crashed run's folder, which is left as it is.  One writer at a time
and increasing run timestamps are assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self, complete_only: bool = True) -> list[int]:
        """Numbers of the complete versions (or of every version folder), ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if not complete_only or fs.exists(marker):
                    found.append(int(name[len(PREFIX):]))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/{PREFIX}{version:08d}"

    def latest(self) -> DataFrame | None:
        """The last complete version, or None for an empty store."""
        v = self.versions()
        return self.spark.read.parquet(self.path(v[-1])) if v else None

    def write(self, snapshot: DataFrame, partitions: int | None = None) -> int:
        """Write ``snapshot`` as the next complete version and return its number.

        Rows are hash-partitioned on the key so each file holds whole customers.
        """
        # Number past every folder, including one left incomplete by a failed run.
        v = self.versions(complete_only=False)
        nxt = (v[-1] + 1) if v else 1
        out = snapshot.repartition(partitions, "customer_id") if partitions else \
            snapshot.repartition("customer_id")
        out.sortWithinPartitions("customer_id", "valid_from").write.mode("errorifexists") \
            .parquet(self.path(nxt))
        return nxt
