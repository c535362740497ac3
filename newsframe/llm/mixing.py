"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Documents of a source are dealt into blocks. Block ``j`` of a source with weight ``w`` may run
from slot ``floor(j / w)`` on and must run before slot ``ceil((j + 1) / w)``. Taking the block
with the earliest deadline among those released keeps every source within one block of its
weight at every point of the sequence. Weights are multiples of ``1 / period``, a step so fine
that rounding them moves no block in practice. Only blocks that exist are scheduled, one number
for every ``BLOCK_ROWS`` documents.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.operators.indexing import dense_index
from newsframe.sources.tables import read_table

#: The finest step of a weight is one part in so many.
PERIOD = 2**40
BLOCK_ROWS = 64
#: The table of sources is broadcast; a column with more values than this is not a source.
MOST_SOURCES = 100_000


def whole_parts(weights: list[float], period: int) -> list[int]:
    """Weights as whole parts of ``period`` by largest remainder; a weight too small for a part gets one from the largest."""
    total = sum(weights)
    exact = [w / total * period for w in weights]
    parts = [int(x) for x in exact]
    for i in sorted(range(len(parts)), key=lambda i: parts[i] - exact[i])[: period - sum(parts)]:
        parts[i] += 1
    largest = [(-p, i) for i, p in enumerate(parts)]
    heapq.heapify(largest)
    for i in [i for i, p in enumerate(parts) if p == 0]:
        most = largest[0][1]
        parts[i], parts[most] = 1, parts[most] - 1
        heapq.heapreplace(largest, (-parts[most], most))
    return parts


def pfair_slots(parts: list[int], blocks: list[int] | None = None) -> list[array]:
    """The slots of each source's ``blocks``, by earliest deadline among released ones; one period of ``sum(parts)`` by default."""
    period = sum(parts)
    blocks = parts if blocks is None else blocks
    slots = [array("q") for _ in parts]
    waiting = [(0, i) for i in range(len(parts)) if blocks[i]]
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:  # the slots of sources that ran out stay empty
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(slots[i]) + 1) * period // parts[i]), i))
        _, i = heapq.heappop(ready)
        slots[i].append(slot)
        if len(slots[i]) < blocks[i]:
            heapq.heappush(waiting, (len(slots[i]) * period // parts[i], i))
        slot += 1
    return slots


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source", key: str = "doc_id", block_rows: int = BLOCK_ROWS, period: int = PERIOD) -> DataFrame:
    """The training order of all documents: ``key``, ``source``, ``block``, ``slot``, ``place``.

    Reading by ``slot``, then ``place``, interleaves blocks of ``block_rows`` documents so that
    every source still in supply stays within one block of its target weight. When a source
    runs out, its slots stay empty and the others keep their proportions; no document is
    dropped or repeated. Without ``weights`` a source's weight is the square root of its size,
    which raises small sources; sources missing from ``weights`` get the smallest one given.
    A null source is a source of its own. Repeated keys keep a place each.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy(source).count().orderBy(F.col(source).asc_nulls_first()).limit(MOST_SOURCES + 1).collect()
    if len(sizes) > MOST_SOURCES:
        raise ValueError(f"{source} has more than {MOST_SOURCES} values")
    if weights is None:
        target = [r["count"] ** 0.5 for r in sizes]
    else:
        target = [weights.get(r[0], min(weights.values())) for r in sizes]
    parts = whole_parts(target, max(period, 2 * len(sizes))) if sizes else []
    slots = pfair_slots(parts, [-(-r["count"] // block_rows) for r in sizes])
    counts = np.array([len(s) for s in slots], np.int64)
    columns = {
        "_at": np.repeat(np.arange(len(slots)), counts),
        "_block": np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts),
        "_slot": np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(s, np.int64) for s in slots)]),
    }
    table = spark.createDataFrame(pa.table(columns))
    kind = docs.schema[source].dataType.simpleString()
    names = spark.createDataFrame([(r[0], i) for i, r in enumerate(sizes)], f"_source {kind}, _place bigint")
    order = [F.xxhash64(F.col(key)).asc(), F.col(key).asc_nulls_first()]
    # A text key that is never null, as rows are numbered by joining on it.
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    placed = dense_index(docs.select(key, source, named.alias("_named")), order, by=["_named"], name="_row")
    block = F.floor(F.col("_row") / block_rows)
    numbered = placed.join(F.broadcast(names), F.col(source).eqNullSafe(F.col("_source")), "left").withColumn("block", block)
    return numbered.join(table, (F.col("_place") == F.col("_at")) & (F.col("block") == F.col("_block")), "left").select(
        key, source, "block", F.col("_slot").alias("slot"), (F.col("_row") % block_rows).alias("place")
    )


def training_order(spark: SparkSession, tables: str) -> DataFrame:
    """The order in which a training run reads all documents, small sources raised."""
    return mix_sources(read_table(spark, tables, "documents"))
