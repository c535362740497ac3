"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer partitions than the cluster has cores.

    A large table read from many files already has enough partitions and is left alone;
    a few large files with one row group each would otherwise put CPU-heavy text work on
    a handful of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def shuffle_partitions(spark) -> int:
    """The session's shuffle width, used for explicit range and hash layouts."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def tasks_for(rows: int, each: int = 20_000) -> int:
    """Tasks for a step on so many small rows; passed to ``coalesce``, it keeps small steps from running as many empty tasks."""
    return max(1, -(-rows // each))
