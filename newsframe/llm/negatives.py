"""Hard negatives for embedding training, found by the threshold algorithm.

A negative is hard if its row carries another label and yet scores in a given window below one
of the anchor's positives. Each block of rows keeps a sorted list per dimension. An anchor reads
the lists from the end that its sign in that dimension favours, scores each new row as a whole,
and stops once no unread row can reach the worst result of any of its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Hard negatives score between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 8192, 256
_FIRST_READ = 64
_NO_LIMIT = 1 << 62


class SortedRows:
    """A block of integer vectors with the order of its rows in every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        # Sums below 2^53 are exact in floating point, whose products are much faster.
        size = int(np.abs(vectors).max(initial=0))
        self.vectors = vectors.astype(np.float64) if size * size * max(1, vectors.shape[1]) < 1 << 53 else vectors
        self.ids, self.labels = ids, labels
        self.order = self.vectors.argsort(axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of the ``k`` best allowed rows within each window of scores, ties by id."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen, scores = np.zeros(n, bool), np.zeros(n, np.int64)
        depth, to = 0, min(n, _FIRST_READ) if len(up) + len(down) else n
        waiting = set(range(len(windows)))
        while depth < n and waiting:
            read = np.full(n, to == n)
            read[self.order[n - to : n - depth, up]] = True
            read[self.order[depth:to, down]] = True
            new = np.flatnonzero(read & ~seen)
            scores[new] = (self.vectors[new] @ anchor.astype(self.vectors.dtype)).astype(np.int64)
            seen[new] = True
            threshold = self.sorted[n - to, up] @ anchor[up] + self.sorted[to - 1, down] @ anchor[down]
            found = scores[seen & allowed]
            for w in list(waiting):
                low, high = windows[w]
                within = found[(found >= low) & (found <= high)]
                if threshold < low or (len(within) >= k and threshold < np.partition(within, len(within) - k)[len(within) - k]):
                    waiting.remove(w)
            depth, to = to, min(n, 2 * to)
        out = []
        for low, high in windows:
            rows = np.flatnonzero(seen & allowed & (scores >= low) & (scores <= high))
            rows = rows[np.lexsort((self.ids[rows], -scores[rows]))[:k]]
            out.append((rows, scores[rows]))
        return out


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().to_numpy(zero_copy_only=False)


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows with the anchor's label (or with another one) for each of its ``windows``, over all of ``rows``.

    Blocks of anchors meet blocks of rows; a row of the result is one find.
    """

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if asked.num_rows and held.num_rows:
            block = SortedRows(_numbers(held, "id"), _numbers(held, "label"), _matrix(held))
            ids, labels, vectors = _numbers(asked, "id"), _numbers(asked, "label"), _matrix(asked)
            for i, windows in enumerate(asked.column("windows").to_pylist()):
                allowed = (block.labels == labels[i]) & (block.ids != ids[i]) if same_label else block.labels != labels[i]
                for w, (found, scores) in enumerate(block.best(vectors[i], allowed, [(x["low"], x["high"]) for x in windows], k)):
                    out.append((np.full(len(found), ids[i]), np.full(len(found), w), block.ids[found], scores))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "window", "found_id", "score"), columns, strict=True)))

    row_blocks, anchor_blocks = -(-rows.count() // ROWS_PER_BLOCK) or 1, -(-anchors.count() // ANCHORS_PER_BLOCK) or 1
    to = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = anchors.withColumn("anchors", own(anchor_blocks)).withColumn("rows", to(row_blocks))
    held = rows.withColumn("rows", own(row_blocks)).withColumn("anchors", to(anchor_blocks))
    # Only vectors of one length can be compared.
    unit = [F.size("vector").alias("width"), "anchors", "rows"]
    found = asked.groupBy(*unit).cogroup(held.groupBy(*unit)).applyInArrow(meet, "anchor_id bigint, window bigint, found_id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components are taken as whole numbers, ``floor(256 * x)``, and a score is the inner product.
    An anchor's positives are its best-scoring other rows of the same label; for each, the best
    rows of other labels that score 30 to 90 percent as much are returned, ties by smaller key.
    Rows without a key, label or vector, or with a null or non-finite component, take no part;
    vectors of different lengths are not compared. Keys are whole numbers. If a key repeats, its
    rows are separate finds, and the anchor is the one with the smallest label and vector.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    columns = [F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), whole.alias("vector")]
    held = usable.select(*columns)
    anchors = usable.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    window = lambda low, high: F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))
    everything = F.array(window(F.lit(-_NO_LIMIT), F.lit(_NO_LIMIT)))
    near = _search(anchors.withColumn("windows", everything), held, True, positives)
    near = near.select(F.col("anchor_id").alias("id"), (F.col("rank") - 1).alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    chosen = near.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    # The least and the greatest whole number within the window.
    limits = F.transform("positives", lambda p: window(F.ceil(p["positive_score"] * LEAST_PERCENT / 100), F.floor(p["positive_score"] * MOST_PERCENT / 100)))
    found = _search(anchors.join(chosen, "id").withColumn("windows", limits).drop("positives"), held, False, negatives)
    pairs = found.join(chosen.withColumnRenamed("id", "anchor_id"), "anchor_id")
    positive = F.get("positives", F.col("window").cast("int"))
    return pairs.select("anchor_id", positive["positive_id"].alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"))
