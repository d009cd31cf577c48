"""Writing marts with a physical layout: partition folders and clustered files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), labels: dict[str, str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a table to ``path`` (a new folder unless another ``mode`` is given).

    With partition columns, the rows of a folder go to one task, and those of a very
    large date to several: few files per folder.  Other tables are range-partitioned
    on the cluster columns, so each task writes a contiguous slice; finding the ranges
    computes the input once more, which partition folders don't need.  Sorting within
    each task on all these columns gives tight Parquet min/max statistics, which lets
    readers skip row groups by cluster key.  ``labels`` are written as a small JSON
    side file.
    """
    keys = list(partition_by) + list(cluster_by)
    out = df
    if partition_by:
        out = df.hint("rebalance", *map(F.col, partition_by))
    elif keys:
        out = df.repartitionByRange(*keys)
    if keys:
        out = out.sortWithinPartitions(*keys)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if labels:
        row = df.sparkSession.range(1, numPartitions=1)
        row.select(*(F.lit(text).alias(name) for name, text in labels.items())).write.json(f"{path}/_labels")
