"""Exchanging many small values by hash in packed rows.

One row for each hash value of a corpus costs more than the value itself. Here a task deals
the values of a stretch of text into buckets, and a row holds one bucket's share as lists. The
number of buckets follows ``spark.sql.shuffle.partitions``, so a bucket stays small if that
setting is sized to the data as usual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newsframe.llm.graph import whole_groups
from newsframe.operators.layout import shuffle_partitions


def bucket_count(spark: SparkSession) -> int:
    return 2 * shuffle_partitions(spark)


def deal(bucket: np.ndarray, columns: dict[str, np.ndarray], kind: int = 0) -> pa.RecordBatch:
    """One row for each bucket that occurs: ``bucket``, ``kind`` and its values of every column as a list."""
    order = bucket.argsort(kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns.values()]
    ints = [pa.array(found.astype(np.int64)), pa.array(np.full(len(found), kind, np.int64))]
    return pa.RecordBatch.from_arrays([*ints, *lists], ["bucket", "kind", *columns])


def buckets(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[dict[int, list[np.ndarray]]]:
    """The values of each bucket by kind, from rows laid out by :func:`by_bucket`."""
    for batch, bounds in whole_groups(batches, ["bucket"]):
        ends = np.append(bounds, batch.num_rows) if bounds[-1] != batch.num_rows else bounds
        kinds = batch.column("kind").to_numpy()
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            cuts = [a, *(a + 1 + np.flatnonzero(np.diff(kinds[a:b]))), b]
            yield {int(kinds[x]): [batch.column(n).slice(x, y - x).flatten().to_numpy() for n in names] for x, y in zip(cuts[:-1], cuts[1:], strict=True)}


def by_bucket(rows: DataFrame) -> DataFrame:
    """Bring the rows of each bucket together, kinds in order."""
    return rows.repartition("bucket").sortWithinPartitions("bucket", "kind")
