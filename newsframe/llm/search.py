"""Ranked lexical search: the best documents for every item of a query set.

Terms are owned by successive stages, rare terms first. A bundle of items visits the stages in
turn and carries, for each shard of documents, the scores gathered so far; a stage adds what its
terms contribute. Between stages, documents that can no longer reach an item's best ones are
dropped from the bundle, and common terms then only add to the scores already begun. All
contributions are whole numbers, so the result does not depend on their order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.llm.words import pieces, split_words
from newsframe.session import cut_lineage
from newsframe.sources.tables import read_table

BEST = 10
#: Query text of one pass over the documents; its terms are broadcast.
ITEM_BYTES = 32 << 20
STAGES = 4
#: A stage owns this many times the postings of all stages before it.
GROWTH = 3
#: Scores held at once for one shard of documents.
SCORES = 4 << 20
#: No term adds as much as this times its weight.
_UNIT = 1_000_000
#: Bytes between terms: ASCII characters other than letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Stage:
    """What a stage needs to know of its items: ``items`` and ``weights`` of term ``t`` are those from ``first[t]`` to ``first[t + 1]``.

    ``rest`` is more than the later stages can add to an item's score, ``least`` the score that
    an item's last result has at least, ``begins`` whether a document may still enter here.
    """

    owned: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    rest: np.ndarray
    least: np.ndarray
    begins: np.ndarray

    def add(self, bundle: tuple[np.ndarray, np.ndarray, np.ndarray], shard: tuple[np.ndarray, np.ndarray], parts: np.ndarray, documents: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Item, document and score of all accumulators after this stage, a range of items at a time.

        ``shard`` has the sorted terms and the documents of its postings, ``parts`` each
        posting's share of the term's weight.
        """
        item, doc, score = bundle
        term, at = shard
        found, start = np.unique(term, return_index=True)
        ends = np.append(start[1:], len(term))
        own = self.owned[found]
        found, start, ends = found[own], start[own], ends[own]
        width = max(1, SCORES // max(1, documents))
        for low in range(0, len(self.rest), width):
            high = min(low + width, len(self.rest))
            total = np.zeros((high - low, documents), np.int64)
            here = (item >= low) & (item < high)
            total[item[here] - low, doc[here]] = score[here]
            open_ = (total > 0) | self.begins[low:high, None]
            for t, a, b in zip(found.tolist(), start.tolist(), ends.tolist(), strict=True):
                x, y = self.first[t] + np.searchsorted(self.items[self.first[t] : self.first[t + 1]], [low, high])
                if x < y:
                    total[np.ix_(self.items[x:y] - low, at[a:b])] += self.weights[x:y, None] * parts[a:b]
            kept = open_ & (total > 0) & (total + self.rest[low:high, None] >= self.least[low:high, None])
            i, d = np.nonzero(kept)
            yield i + low, d, total[i, d]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts and each text's bounds."""
    words = split_words(texts, lower=True, between=_BETWEEN)
    return words.hashes(), words.first


def _best(item: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """The places of each item's ``k`` highest scores, the smaller ``tie`` first."""
    order = np.lexsort((tie, -score, item))
    ranked = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _lists(columns: dict[str, np.ndarray | pa.Array]) -> dict[str, pa.Array]:
    """Each column as a single row that lists its values."""
    return {name: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c if isinstance(c, pa.Array) else pa.array(c)) for name, c in columns.items()}


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row for each shard: its documents with their numbers of terms, and where each term of ``vocabulary`` occurs how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for number, batch in enumerate(pieces(batches, "_text")):
            hashes, bounds = _terms(batch.column("_text"))
            n = np.diff(bounds)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            asked = known[at] == hashes
            doc = np.repeat(np.arange(len(n)), n)[asked]
            found, often = np.unique(at[asked] * len(n) + doc, return_counts=True)
            shard = (TaskContext.get().partitionId() << 32) + number
            lists = _lists({"keys": batch.column("_key"), "sizes": n, "term": found // len(n), "doc": found % len(n), "often": often})
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard]), **lists})

    kind = docs.schema["_key"].dataType.simpleString()
    return docs.mapInArrow(index, f"shard bigint, keys array<{kind}>, sizes array<bigint>, term array<bigint>, doc array<bigint>, often array<bigint>")


def _item_terms(items: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted vocabulary of ``items``; term, item and number of occurrences, sorted."""
    hashes, bounds = _terms(items)
    vocabulary, term = np.unique(hashes, return_inverse=True)
    found, often = np.unique(term * max(1, len(items)) + np.repeat(np.arange(len(items)), np.diff(bounds)), return_counts=True)
    return vocabulary, found // max(1, len(items)), found % max(1, len(items)), often


def _visitor(shared: Broadcast, n_docs: int, all_terms: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The work of one stage on the bundle of one shard; the last stage, which has the items' ids, makes the final selection."""

    def flat(table: pa.Table, column: str) -> pa.Array:
        return table.column(column).combine_chunks().flatten()

    def visit(bundle: pa.Table, shard: pa.Table) -> pa.Table:
        stage, ids = shared.value
        term, doc, often, sizes = (flat(shard, c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("term", "doc", "often", "sizes"))
        begun = tuple(flat(bundle, c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("item", "doc", "score"))
        keys = flat(shard, "keys")
        length = 25 + 75 * sizes[doc] * n_docs // max(1, all_terms)
        parts = 1_000_000_000 * often // (1000 * often + 8 * length)
        tie = np.empty(len(keys), np.int64)
        tie[pc.sort_indices(keys).to_numpy()] = np.arange(len(keys))
        out = []
        for i, d, score in stage.add(begun, (term, doc), parts, len(keys)):
            top = _best(i, score, tie[d], k)
            out.append((i[top], d[top], score[top]) if ids is not None else (i, d, score, i[top], score[top]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        if ids is not None:
            return pa.table({"_item": columns[0], "item_id": ids.take(pa.array(columns[0])), "_key": keys.take(pa.array(columns[1])), "score": columns[2]})
        packed = _lists(dict(zip(("item", "doc", "score", "best_item", "best_score"), columns, strict=True)))
        return pa.table({"shard": shard.column("shard").combine_chunks(), **packed})

    return visit


def _search(docs: DataFrame, ids: pa.Array, texts: pa.Array, id_kind: str, k: int) -> DataFrame:
    """One pass for items of bounded size; ``_item`` numbers them."""
    kind = docs.schema["_key"].dataType.simpleString()
    result = f"_item bigint, item_id {id_kind}, _key {kind}, score bigint"
    vocabulary, term, item, repeats = _item_terms(texts)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], result)
    spark = docs.sparkSession
    postings = cut_lineage(_postings(docs, vocabulary))
    total = lambda c: F.aggregate(c, F.lit(0).cast("bigint"), lambda s, x: s + x)
    n_docs, all_terms = (x or 0 for x in postings.agg(F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.sum(total("sizes"))).first())
    found = postings.select(F.explode("term").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[found.column("term").to_numpy()] = found.column("count").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)

    # Terms in order of weight, dealt to stages of growing size.
    by_weight = np.lexsort((np.arange(len(df)), -weight))
    shares = np.cumsum(df[by_weight]) / max(1, df.sum())
    stage_of = np.empty(len(df), np.int64)
    stage_of[by_weight] = np.searchsorted([GROWTH ** float(s + 1 - STAGES) for s in range(STAGES - 1)], shares)
    first = np.searchsorted(term, np.arange(len(df) + 1))
    weights = repeats * weight[term]
    possible = np.zeros((STAGES + 1, len(texts)), np.int64)
    np.add.at(possible, (stage_of[term], item), weights * _UNIT)
    rest = possible[::-1].cumsum(axis=0)[::-1]  # what stages from this one on can add
    least = np.zeros(len(texts), np.int64)

    bundles = spark.createDataFrame([], "shard bigint, item array<bigint>, doc array<bigint>, score array<bigint>, best_item array<bigint>, best_score array<bigint>")
    for number in range(STAGES):
        last = number == STAGES - 1
        stage = Stage(stage_of == number, first, item, weights, rest[number + 1], least, rest[number] >= least)
        visit = _visitor(spark.sparkContext.broadcast((stage, ids if last else None)), n_docs, all_terms, k)
        added = bundles.groupBy("shard").cogroup(postings.groupBy("shard")).applyInArrow(visit, result if last else bundles.schema)
        if last:
            break
        bundles = cut_lineage(added)
        scores = bundles.select(F.explode(F.arrays_zip("best_item", "best_score")).alias("x")).select("x.*")
        place = F.row_number().over(Window.partitionBy("best_item").orderBy(F.desc("best_score")))
        reached = scores.withColumn("place", place).where(F.col("place") <= k).where(F.col("place") == k).toArrow()
        least = np.zeros(len(texts), np.int64)
        least[reached.column("best_item").to_numpy()] = reached.column("best_score").to_numpy()
    return added


def best_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", k: int = BEST, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``key`` and ``score`` of the ``k`` documents that match each row of ``items`` best.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII, A-Z as a-z.
    A term weighs more the fewer documents hold it; its part of a score grows with its frequency
    in a document and falls with the document's length. Equal scores are ordered by key, a null
    key last. Null and empty texts match nothing. Equal rows of ``items`` are one item; rows that
    share an id only are separate items. Documents that repeat are separate finds.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    asked = items.select("item_id", F.col("text").alias("_text")).where("_text IS NOT NULL").distinct()
    size = asked.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    passes = -(-size // item_bytes) or 1
    id_kind = items.schema["item_id"].dataType.simpleString()
    best = Window.partitionBy("_item").orderBy(F.desc("score"), F.col("_key").asc_nulls_last())
    out = None
    for number in range(passes):
        table = asked.where(F.pmod(F.xxhash64("item_id", "_text"), F.lit(passes)) == number).toArrow().combine_chunks()
        ids, texts = (table.column(c).chunk(0) if table.num_rows else pa.array([], table.schema.field(c).type) for c in ("item_id", "_text"))
        found = _search(rows, ids, texts, id_kind, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found = found.select("item_id", "rank", F.col("_key").alias(key), "score")
        out = found if out is None else out.union(found)
    return out


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
