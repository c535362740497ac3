"""Weighted rank propagation (TextRank / PageRank style) as repeated joins.

One synchronous round is ``r'(i) = base + d * sum_j w(j,i) * r(j) / sum_k w(j,k)``. Edge
weights are normalised once per source and the edge table is partitioned by source once;
each round then joins the current ranks to the edges and sums contributions by target.
Lineage is cut every few rounds in the shared checkpoint folder, so a lost executor
recomputes at most those rounds.

Where no edge leaves its group (sentences of one article, say), all rounds of a group run in
one task, and its edges are never shuffled between rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsframe.operators.layout import shuffle_partitions
from newsframe.operators.segment import in_pieces
from newsframe.session import cut_lineage


def normalise_edges(edges: DataFrame, keys: list[str]) -> DataFrame:
    """``(src_*, dst_*, p)`` with ``p = w / sum of w out of src``; zero-weight sources send nothing."""
    src = [f"src_{k}" for k in keys]
    out = edges.groupBy(*src).agg(F.sum("weight").alias("_wsum"))
    return (
        edges.join(out, src)
        .where(F.col("_wsum") != 0)
        .select(*src, *[f"dst_{k}" for k in keys], (F.col("weight") / F.col("_wsum")).alias("p"))
    )


def propagate(
    nodes: DataFrame,
    edges: DataFrame,
    keys: list[str],
    iterations: int,
    damping: float = 0.85,
    initial: float = 1.0,
    checkpoint_every: int = 5,
    within: str | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` synchronous rounds.

    ``nodes`` has the key columns ``keys``; ``edges`` has ``src_<k>``, ``dst_<k>`` and
    ``weight``. Every rank starts at ``initial``. Returns the node keys and ``rank``.

    ``within`` names the one of two keys that both ends of every edge share. ``edges`` then has
    one row for each value of it, with lists ``src`` and ``dst`` of the other key and ``weight``;
    each entry links both ways.
    """
    if within:
        (key,) = [k for k in keys if k != within]
        return _propagate_within(nodes, edges, within, key, iterations, damping, initial)
    base = 1.0 - damping
    src = [f"src_{k}" for k in keys]
    dst = [f"dst_{k}" for k in keys]
    spark = nodes.sparkSession
    n = shuffle_partitions(spark)
    norm = cut_lineage(normalise_edges(edges, keys).repartition(n, *src))
    nodes = nodes.select(*keys).distinct()
    ranks = nodes.withColumn("rank", F.lit(float(initial)))
    for i in range(iterations):
        sent = ranks.select(*[F.col(k).alias(s) for k, s in zip(keys, src)], "rank")
        contrib = (
            norm.join(sent, src)
            .groupBy(*dst)
            .agg(F.sum(F.col("p") * F.col("rank")).alias("_in"))
            .select(*[F.col(d).alias(k) for k, d in zip(keys, dst)], "_in")
        )
        ranks = nodes.join(contrib, keys, "left").select(
            *keys, (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
        )
        if checkpoint_every and (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
            ranks = cut_lineage(ranks)
    return ranks


def _propagate_within(nodes: DataFrame, edges: DataFrame, group: str, key: str, iterations: int, damping: float, initial: float) -> DataFrame:
    """The rounds of :func:`propagate` over ``group`` and ``key``, each group's in one task."""
    base = 1.0 - damping
    kind = dict(nodes.dtypes)[key]

    def rounds(one: np.ndarray, other: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate([one, other]), return_inverse=True)
        src, dst, weight = at, np.roll(at, len(one)), np.concatenate([weight, weight])
        out = np.bincount(src, weight, len(found))[src]
        share = np.divide(weight, out, out=np.zeros(len(weight)), where=out != 0)
        rank = np.full(len(found), float(initial))
        for _ in range(iterations):
            rank = base + damping * np.bincount(dst, share * rank[src], len(found))
        return found, rank

    @arrow_udf(f"array<struct<{key}: {kind}, rank: double>>")
    def ranked(links: pa.Array) -> pa.Array:
        src, dst, weight = links.flatten()
        ends = np.append(0, np.cumsum(pc.list_value_length(src).to_numpy()))
        src, dst, weight = (x.flatten().to_numpy() for x in (src, dst, weight))
        found, ranks = zip(*(rounds(src[a:b], dst[a:b], weight[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)), strict=True)
        starts = pa.array(np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32))
        return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(ranks))], [key, "rank"]))

    ranks = edges.select(group, F.inline(in_pieces(ranked)(F.struct("src", "dst", "weight"))))
    unlinked = F.lit(base if iterations else float(initial))
    return nodes.select(group, key).distinct().join(ranks, [group, key], "left").select(
        group, key, F.coalesce("rank", unlinked).alias("rank")
    )
