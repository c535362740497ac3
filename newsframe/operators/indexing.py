"""Dense row numbering that stays distributed, even when one key holds most rows.

``F.row_number()`` over a window without a partition key pulls every row into one task,
and over a hot key it pulls that key's rows into one task. Here rows are range-partitioned
on (key, order), so a hot key is split across several partitions; each partition numbers
its rows locally in sorted order, and a small table of per-partition counts gives each
partition its offset within every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.operators.layout import shuffle_partitions
from newsframe.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_index(
    df: DataFrame,
    order: list[Column],
    by: list[str] | None = None,
    name: str = "idx",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in ``order`` within each group of ``by``.

    ``order`` must make rows unique within a group for the numbering to be deterministic.
    """
    by = list(by or [])
    n = partitions or shuffle_partitions(df.sparkSession)
    keys = [F.col(k).asc_nulls_first() for k in by] + list(order)
    # Freeze the range layout: partition boundaries come from a sample and must not
    # change between the count pass and the numbering pass.
    laid = cut_lineage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    counts = laid.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *by, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    join_keys = ["_part"] + by
    out = laid.join(F.broadcast(offsets) if not by else offsets, join_keys, "left")
    return out.withColumn(
        name, (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)).cast("bigint")
    ).drop("_part", "_local", "_n", "_first", "_offset")


def sessionize(df: DataFrame, by: str, ts: str, tie: str, gap_us: int, partitions: int | None = None) -> DataFrame:
    """Add ``session``: the number of each row's session within its ``by`` group.

    A session is a maximal run of rows, in (``ts``, ``tie``) order, where each row is at most
    ``gap_us`` microseconds after the previous one. Rows are range-partitioned on
    (by, ts, tie) so one very active group spans many partitions; each partition finds
    session starts locally, and two small per-partition summaries supply the previous
    partition's last time and the number of sessions already started in the group.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    keys = [F.col(by).asc(), F.col(ts).asc(), F.col(tie).asc()]
    laid = cut_lineage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    micros = F.unix_micros(F.col(ts))
    local = Window.partitionBy("_part", by).orderBy("_local")
    first_pass = laid.withColumn("_prev", F.lag(micros).over(local))
    edges = laid.groupBy("_part", by).agg(F.max(micros).alias("_last"))
    before = Window.partitionBy(by).orderBy("_part")
    edges = edges.select("_part", by, F.lag("_last").over(before).alias("_prev_part_last"))
    marked = first_pass.join(edges, ["_part", by], "left").withColumn(
        "_start",
        F.coalesce(F.col("_prev"), F.col("_prev_part_last")).isNull()
        | (micros - F.coalesce(F.col("_prev"), F.col("_prev_part_last")) > F.lit(gap_us)),
    )
    marked = cut_lineage(marked.withColumn("_run", F.sum(F.col("_start").cast("long")).over(local.rowsBetween(Window.unboundedPreceding, 0))))
    starts = marked.groupBy("_part", by).agg(F.sum(F.col("_start").cast("long")).alias("_n"))
    offsets = starts.select(
        "_part", by, F.coalesce(F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    out = marked.join(offsets, ["_part", by], "left").withColumn("session", F.col("_off") + F.col("_run"))
    return out.drop("_part", "_local", "_prev", "_prev_part_last", "_start", "_run", "_off")
