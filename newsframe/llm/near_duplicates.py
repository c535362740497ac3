"""N-gram Jaccard join by chosen paths: every document gets its class of near-duplicates.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles is 0.8 or
more. Candidates come from splitting the texts recursively: at each node a sampled position of
the texts' minimum-hash signatures says which shared shingle decides where a text goes next,
often with a second position as well, so that similar texts stay together on some path. Nodes
split until few members are unlike a chosen one, the pivot; those are compared with all others
by brute force, and the rest are tied together by the pivot. A node whose members are alike on
the whole would hardly shrink any more and becomes one group of candidates. Several runs from different
positions bring the recall to its target. Groups found this way are verified by exact
similarity of the whole shingle sets, in blocks of bounded size.

Texts with the same words in the same order are one text with several copies throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.columns import unused_name
from newsframe.llm.graph import leaders, whole_groups
from newsframe.llm.words import Words, mix, pieces, split_words, with_fields
from newsframe.operators.components import connected_components
from newsframe.operators.layout import shuffle_partitions, tasks_for
from newsframe.session import cut_lineage
from newsframe.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_FROM = 0.8
RECALL = 0.9999
#: A node of so many members is compared as a whole.
PART = 256
#: Members of a larger node, besides those similar to its pivot, that are compared with all others; with more of them it splits.
UNLIKE = 64
#: Members of a large node, about, from which the pivot is chosen.
PIVOT_SAMPLE = 32
#: A node whose members agree with the pivot in this share of positions on average splits no further.
DENSE = 0.6
#: Share of splits that follow a second position too. Similar texts then seldom part for good, and nodes of others still shrink.
SECOND_PATH = 0.6
#: Splits in a row after which the recall still holds; nodes split on for as long as they need.
SPLITS = 10
#: Members of one block in the exact comparison.
BLOCK = 256
_SIGNATURE = 64
_FACTORS = mix(np.arange(_SIGNATURE, dtype=np.uint64), 21) | np.uint64(1)
_MASKS = mix(np.arange(_SIGNATURE, dtype=np.uint64), 22)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and each text's bounds; a text of one to four words is one shingle."""
    hashes = words.hashes()
    at, found = words.windows(hashes, SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        whole = np.array([mix(hashes[words.first[d] : words.first[d + 1]] * np.arange(1, words.counts[d] + 1, dtype=np.uint64), 5).sum() for d in short], np.uint64)
        at, found = np.concatenate([at, words.first[short]]), np.concatenate([found, whole])
        order = at.argsort(kind="stable")
        at, found = at[order], found[order]
    return found, np.searchsorted(at, words.first)


def _signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text_hash``, ``text_id`` (a 64-bit hash of the word sequence; null if there is no word) and ``signature`` of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            words = split_words(batch.column(text))
            found, bounds = shingles(words)
            full = np.flatnonzero(np.diff(bounds))
            signature = np.zeros((len(full), _SIGNATURE), np.int32)
            for k in range(_SIGNATURE if len(full) else 0):
                least = np.minimum.reduceat((found ^ _MASKS[k]) * _FACTORS[k], bounds[full])
                signature[:, k] = (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            ids = text_ids(words)[full].view(np.int64)
            at = np.full(batch.num_rows, -1)
            at[full] = np.arange(len(full))
            take = pa.array(at, mask=at < 0)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * _SIGNATURE), pa.array(signature.ravel()))
            yield batch.drop_columns([text]).append_column("text_id", pa.array(ids).take(take)).append_column("signature", lists.take(take))

    rows = docs.select(key, F.xxhash64(text).alias("text_hash"), text)
    return rows.mapInArrow(sign, with_fields(rows.drop(text), "text_id bigint, signature array<int>"))


def text_ids(words: Words) -> np.ndarray:
    """One hash of each text's word sequence."""
    place = np.arange(len(words.start)) - words.first[words.text_of]
    total = np.zeros(len(words.start) + 1, np.uint64)
    np.cumsum(mix(words.hashes(3) ^ mix(place.astype(np.uint64), 4)), out=total[1:])
    return mix(total[words.first[1:]] - total[words.first[:-1]], 6)


def runs_needed(similar_from: float, recall: float) -> int:
    """Runs after which a pair of this similarity has met in a leaf with probability ``recall``, ``SPLITS`` splits deep."""
    agreeing = np.arange(_SIGNATURE + 1)
    chance = np.array([math.comb(_SIGNATURE, k) * similar_from**k * (1 - similar_from) ** (_SIGNATURE - k) for k in agreeing])
    agree = agreeing / _SIGNATURE
    together = agree
    for _ in range(SPLITS):
        one = agree * together
        together = one + SECOND_PATH * one * (1 - one)
    return next((runs for runs in range(1, _SIGNATURE) if chance @ (1 - together) ** runs <= 1 - recall), _SIGNATURE)


def _least_agreement(similar_from: float) -> float:
    """Share of agreeing signature positions that similar texts hardly ever fall below."""
    return similar_from - 5 * math.sqrt(similar_from * (1 - similar_from) / _SIGNATURE)


def _pivots(sample: DataFrame) -> DataFrame:
    """``node``, ``pivot`` and ``pivot_signature``: the member of each node's sample that is most like the others."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, ["node"]):
            signature = batch.column("signature").flatten().to_numpy().reshape(-1, _SIGNATURE)
            ends = np.append(bounds, batch.num_rows) if bounds[-1] != batch.num_rows else bounds
            best = [a + int((signature[a:b, None] == signature[a:b]).sum(axis=(1, 2)).argmax()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(best)) for c in ("node", "text_id", "signature")], ["node", "pivot", "pivot_signature"])

    laid = sample.select("node", "text_id", "signature").repartition("node").sortWithinPartitions("node", "text_id")
    return laid.mapInArrow(choose, "node bigint, pivot bigint, pivot_signature array<int>")


def _leaves(texts: DataFrame, runs: int, similar_from: float) -> tuple[DataFrame, DataFrame]:
    """``node``, ``part`` and ``text_id`` of the members that are compared with each other, and links ``a``, ``b`` that tie dense nodes."""
    signed = texts.select("text_id", "signature")
    nodes = texts.select("text_id", F.posexplode(F.slice("signature", 1, runs)).alias("run", "value"))
    nodes = nodes.select(F.xxhash64("run", "value").alias("node"), "text_id")
    position = lambda k: F.pmod(F.xxhash64("node", F.lit(k)), F.lit(_SIGNATURE)).cast("int")
    step = lambda k: F.xxhash64("node", F.lit(k), F.get("signature", position(k)))
    second = F.pmod(F.xxhash64("node"), F.lit(1000)) < int(1000 * SECOND_PATH)
    same = F.aggregate(F.zip_with("signature", "pivot_signature", lambda a, b: (a == b).cast("int")), F.lit(0), lambda s, x: s + x)
    leaves, ties = [], [texts.select(F.col("text_id").alias("a"), F.col("text_id").alias("b")).limit(0)]
    while True:
        # Most nodes have one member and end here.
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("text_id").alias("first")).where("n > 1")
        sized = cut_lineage(nodes.join(sizes, "node"))
        leaves.append(sized.where(F.col("n") <= PART).select("node", F.lit(0).cast("bigint").alias("part"), "text_id"))
        large = sized.where(F.col("n") > PART)
        n_large = large.count()
        if not n_large:
            break
        tasks = tasks_for(n_large)
        large = large.coalesce(tasks)
        if len(leaves) == 1:  # later nodes hold no other texts than these
            signed = cut_lineage(signed.join(large.select("text_id").distinct(), "text_id", "left_semi").coalesce(tasks))
        sampled = F.pmod(F.xxhash64("node", "text_id"), F.ceil(F.col("n") / PIVOT_SAMPLE)) == 0
        pivots = _pivots(large.where(sampled | (F.col("text_id") == F.col("first"))).join(signed, "text_id"))
        members = large.join(signed, "text_id").join(pivots, "node")
        next_nodes = F.when(second, F.array(step(1), step(2))).otherwise(F.array(step(1)))
        members = cut_lineage(members.select("node", "text_id", "n", "first", "pivot", same.alias("same"), next_nodes.alias("next")).coalesce(tasks))
        near = F.col("same") >= _least_agreement(similar_from) * _SIGNATURE
        kinds = members.groupBy("node").agg((F.count_if(~near) <= UNLIKE).alias("ends"), (F.avg("same") >= DENSE * _SIGNATURE).alias("dense"))
        # One short row for each node, written down because three tables below read it.
        members = members.join(cut_lineage(kinds.coalesce(tasks)), "node").coalesce(tasks)
        # To the smallest member, which most runs share, so that their links are the same.
        ties.append(members.where("dense AND NOT ends AND text_id <> first").select("text_id", "first"))
        # Members similar to the pivot are dealt into parts; it joins each to tie them together, and so do the others, to meet them all.
        parts = F.ceil(F.col("n") / PART)
        dealt = near & (F.col("text_id") != F.col("pivot"))
        part = F.when(dealt, F.array(F.pmod(F.xxhash64("text_id"), parts))).otherwise(F.sequence(F.lit(0).cast("bigint"), parts - 1))
        leaves.append(members.where("ends").select("node", F.explode(part).alias("part"), "text_id"))
        nodes = members.where("NOT ends AND NOT dense").select(F.explode("next").alias("node"), "text_id")
    # Each split adds a few small partitions.
    return tuple(reduce(DataFrame.union, found).coalesce(shuffle_partitions(texts.sparkSession)) for found in (leaves, ties))


def _likely_links(leaves: DataFrame, texts: DataFrame, similar_from: float) -> DataFrame:
    """Links that tie together members of a leaf whose signatures agree almost as often as those of similar texts do."""
    agree = _least_agreement(similar_from)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, ["node", "part"]):
            signature = batch.column("signature").flatten().to_numpy().reshape(-1, _SIGNATURE)
            first = np.arange(batch.num_rows)
            ends = np.append(bounds, batch.num_rows) if bounds[-1] != batch.num_rows else bounds
            sizes = np.diff(ends)
            pair = ends[:-1][sizes == 2]
            same = (signature[pair] == signature[pair + 1]).mean(axis=1) >= agree
            first[pair[same] + 1] = pair[same]
            for a, b in zip(ends[:-1][sizes > 2], ends[1:][sizes > 2], strict=True):
                own = signature[a:b]
                alike = np.stack([(own == row).mean(axis=1) >= agree for row in own])
                first[a:b] = a + leaders(alike)
            ids = batch.column("text_id")
            linked = np.flatnonzero(first != np.arange(batch.num_rows))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(first[linked]))], ["a", "b"])

    members = leaves.join(texts.select("text_id", "signature"), "text_id")
    laid = members.repartition("node", "part").sortWithinPartitions("node", "part", "text_id")
    return laid.mapInArrow(compare, "a bigint, b bigint")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(at, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[at]
    owner, at = owner[keep], column[at[keep]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = at.argsort(kind="stable")
    owner, at = owner[order], at[order]
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(at, [low, low + 4096])
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], at[a:b] - low] = 1
        out += table @ table.T
    return out


def _exact_links(members: DataFrame, similar_from: float) -> DataFrame:
    """Exact links within groups of candidates: ``text_id``, ``links`` and the linked text ``leader`` that ties it to its class.

    A group of ``n`` texts is dealt into blocks, and each pair of blocks is one unit of work, so
    no task holds more than two blocks whatever the group's size.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("text_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "text_id", "copies", "shingles")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, ["component", "low", "high"]):
            ends = np.append(bounds, batch.num_rows) if bounds[-1] != batch.num_rows else bounds
            sets = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            copies = batch.column("copies").to_numpy()
            block, low, high = (batch.column(c).to_numpy() for c in ("block", "low", "high"))
            links, first = np.zeros(batch.num_rows, np.int64), np.arange(batch.num_rows)
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                if b - a < 2:
                    continue
                size = np.array([len(s) for s in sets[a:b]])
                common = overlaps(sets[a:b])
                similar = common >= similar_from * (size[:, None] + size - common) - 1e-6
                np.fill_diagonal(similar, False)
                if low[a] != high[a]:  # pairs within a block are counted with that block alone
                    similar &= block[a:b, None] != block[a:b]
                links[a:b] = similar @ copies[a:b]
                first[a:b] = a + leaders(similar)
            ids = batch.column("text_id")
            yield pa.RecordBatch.from_arrays([ids, pa.array(links), ids.take(pa.array(first))], ["text_id", "links", "leader"])

    laid = dealt.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "text_id")
    return laid.mapInArrow(verify, "text_id bigint, links bigint, leader bigint")


def _with_shingles(docs: DataFrame, text: str) -> DataFrame:
    """Replace the text by its sorted distinct shingles, packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            words = split_words(batch.column(text))
            found, bounds = shingles(words)
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            own = text_ids(words).view(np.int64)
            out = batch.drop_columns([text]).append_column("shingles", pa.array(sets, pa.binary()))
            yield out.filter(pa.array(own == batch.column("text_id").to_numpy()))

    return docs.mapInArrow(pack, with_fields(docs.drop(text), "shingles binary"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similar_from: float = SIMILAR_FROM, recall: float = RECALL) -> DataFrame:
    """``key``, ``class_id``, ``n_links``, ``text_hash`` and ``class_text`` for every row of ``docs``.

    A class is a connected component of links; its id is the smallest key in it. ``n_links``
    counts the other rows whose text is similar, copies included. Texts without a word,
    null ones included, are a class of their own and have no link; a null key takes part and
    is never a class id unless all keys of the class are null. Where keys repeat, ``class_text``
    (the smallest text id of the class, null without a word) tells classes apart, and ``text_hash``
    (``xxhash64`` of the text) rows.
    """
    rows = cut_lineage(_signatures(docs, key, text))
    texts = cut_lineage(rows.where("text_id IS NOT NULL").groupBy("text_id").agg(F.min(key).alias("rep"), F.coalesce(F.min_by("text_hash", key), F.min("text_hash")).alias("rep_hash"), F.count("*").alias("copies"), F.any_value("signature").alias("signature")))
    leaves, ties = _leaves(texts, runs_needed(similar_from, recall), similar_from)
    groups = connected_components(_likely_links(leaves, texts, similar_from).union(ties))
    members = groups.join(texts.select("text_id", "rep", "rep_hash", "copies"), groups["node"] == F.col("text_id")).select("component", "text_id", "rep", "rep_hash", "copies")
    # By key and text, as keys may be null or repeat.
    whole = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    with_text = members.join(whole, F.col("rep").eqNullSafe(F.col("_key")) & (F.col("rep_hash") == F.col("_hash"))).drop("_key", "_hash", "rep", "rep_hash")
    exact = cut_lineage(_exact_links(_with_shingles(with_text, "_text").dropDuplicates(["text_id"]), similar_from))
    classes = connected_components(exact.select("text_id", "leader"))
    links = exact.groupBy("text_id").agg(F.sum("links").alias("links"))
    named = texts.drop("signature", "rep_hash").join(links, "text_id", "left").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    named = cut_lineage(named.withColumn("component", F.coalesce("component", "text_id")))
    ids = named.groupBy("component").agg(F.min("rep").alias("class_id"))
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    named = named.join(ids, "component").select("text_id", "class_id", links.alias("n_links"), F.col("component").alias("class_text"))
    class_id = F.when(F.col("text_id").isNull(), F.col(key)).otherwise(F.col("class_id")).alias("class_id")
    return rows.join(named, "text_id", "left").select(key, class_id, F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_hash", "class_text")


def one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate class, that with the smallest key; texts without a word all stay."""
    classes = near_duplicate_classes(docs, key, text)
    row = F.struct(F.col(key).isNull(), F.col(key).alias("key"), F.col("text_hash").alias("hash"))
    kept = classes.where("class_text IS NOT NULL").groupBy("class_text").agg(F.min(row).alias("row")).select("row.key", "row.hash").distinct()
    own = unused_name(docs, "text_hash")
    hashed = docs.withColumn(own, F.xxhash64(text)).alias("docs")
    same = F.col(f"docs.{key}").eqNullSafe(F.col("kept.key")) & (F.col(f"docs.{own}") == F.col("kept.hash"))
    wordless = ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    first = hashed.where(~wordless).join(kept.alias("kept"), same, "left_semi").dropDuplicates([key, own])
    return first.union(hashed.where(wordless)).drop(own)


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document and its number of similar documents."""
    return near_duplicate_classes(read_table(spark, tables, "documents"))
