"""Benchmark decontamination: short test items found inside long documents.

The share of an item's five-word shingles that a document holds (containment) is exact, but
comparing every document with every item is not affordable, and plain MinHash misses a short
item in a long text. Items are therefore partitioned by size. For items of up to ``w``
shingles, each document is cut into overlapping stretches of ``2 * w`` shingles, so an
occurrence lies whole in one stretch that is at most four times its size, and shares some of
its minimum hashes. Items found that way are verified by exact containment in the whole document.
An item of under five words is one shingle of its own length and is looked up as such.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.words import mix, pieces, split_words, with_fields
from newsframe.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINED_FROM = 0.8
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
_HASHES = 48
_FACTORS = mix(np.arange(_HASHES, dtype=np.uint64), 11) | np.uint64(1)
_MASKS = mix(np.arange(_HASHES, dtype=np.uint64), 12)


@dataclass
class ItemIndex:
    """``shingles[i]`` are the distinct shingles of item ``i``; ``sizes`` maps a stretch width to its items and their minimum hashes, sorted for each hash function; ``short`` maps a number of words below a shingle's to the items that long and their hashes, sorted."""

    shingles: list[np.ndarray]
    sizes: dict[int, tuple[np.ndarray, np.ndarray]]
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, texts: pa.Array) -> ItemIndex:
        words = split_words(texts, lower=True)
        at, hashes = words.windows(words.hashes(), SHINGLE_WORDS)
        bounds = np.searchsorted(at, words.first)
        shingles = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        widths = np.array([max(2, 1 << int(n - 1).bit_length()) if n else 0 for n in np.diff(bounds)], np.int64)
        sizes = {}
        for width in np.unique(widths[widths > 0]):
            items = np.flatnonzero(widths == width)
            minima = np.array([[((shingles[i] ^ m) * f).min() for i in items] for m, f in zip(_MASKS, _FACTORS, strict=True)])
            order = minima.argsort(axis=1)
            sizes[int(width)] = (items[order], np.take_along_axis(minima, order, axis=1))
        short = {}
        for length in {int(n) for n in words.counts if 0 < n < SHINGLE_WORDS}:
            items = np.flatnonzero(words.counts == length)
            whole = words.windows(words.hashes(), length)
            hashes = whole[1][np.searchsorted(whole[0], words.first[items])]
            order = hashes.argsort()
            short[length] = items[order], hashes[order]
        return cls(shingles, sizes, short)

    def search(self, texts: pa.Array, contained_from: float) -> list[list[tuple[int, float]]]:
        """For each text, the items whose containment reaches ``contained_from``, with it."""
        words = split_words(texts, lower=True)
        found: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
        for length, (items, wanted) in self.short.items():
            at, hashes = words.windows(words.hashes(), length)
            hit = np.isin(hashes, wanted)
            for t, h in set(zip(words.text_of[at[hit]].tolist(), hashes[hit].tolist(), strict=True)):
                h = np.uint64(h)
                found[t] += [(int(i), 1.0) for i in items[np.searchsorted(wanted, h) : np.searchsorted(wanted, h, "right")]]
        at, hashes = words.windows(words.hashes(), SHINGLE_WORDS)
        if not len(at):
            return found
        bounds = np.searchsorted(at, words.first)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        place = np.arange(len(at)) - bounds[text]
        chunks = {}
        for width in self.sizes:
            starts = np.flatnonzero(place % width == 0)
            chunks[width] = starts, text[starts], np.append(text[starts][1:] == text[starts][:-1], False)
        pairs = []
        for k in range(_HASHES):
            values = (hashes ^ _MASKS[k]) * _FACTORS[k]
            for width, (items, minima) in self.sizes.items():
                starts, owner, more = chunks[width]
                least = np.minimum.reduceat(values, starts)
                least[:-1] = np.where(more[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
                low, high = np.searchsorted(minima[k], least), np.searchsorted(minima[k], least, "right")
                hit = np.flatnonzero(high > low)
                for a, b, t in zip(low[hit], high[hit], owner[hit], strict=True):
                    pairs += [(int(t), int(i)) for i in items[k][a:b]]
        for t, i in sorted(set(pairs)):
            share = float(np.isin(self.shingles[i], hashes[bounds[t] : bounds[t + 1]]).mean())
            if share >= contained_from:
                found[t].append((i, share))
        return found


def find_test_items(docs: DataFrame, items: DataFrame, contained_from: float = CONTAINED_FROM, text: str = "text", items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Add ``test_items`` to ``docs``: item_id and containment of each item found, an empty list if none.

    A-Z count as a-z. An item of under five words is found where all its words stand in a row.
    Null texts hold no item; items without a word or an id are left out. Copies of an item id are
    searched for separately and reported once, with the largest containment. Documents are
    neither lost nor merged; an existing column ``test_items`` is replaced.
    """
    docs = docs.drop("test_items")
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", F.col("text").alias("_text"))
    passes = max(1, -(-items.count() // items_per_pass))
    kind = items.schema["item_id"].dataType.simpleString()
    schema = with_fields(docs, f"test_items array<struct<item_id: {kind}, containment: double>>")
    out = docs.withColumn("test_items", F.array().cast(schema["test_items"].dataType))
    for k in range(passes):
        table = items.where(F.pmod(F.xxhash64("item_id", "_text"), F.lit(passes)) == k).toArrow()
        ids = table.column("item_id").to_pylist()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex.build(table.column("_text").combine_chunks()))

        def search(batches: Iterator[pa.RecordBatch], index=index, ids=ids) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text):
                last = batch.schema.get_field_index("test_items")
                merged = []
                for before, new in zip(batch.column(last).to_pylist(), index.value.search(batch.column(text), contained_from), strict=True):
                    best = {x["item_id"]: x["containment"] for x in before}
                    for i, share in new:
                        best[ids[i]] = max(share, best.get(ids[i], 0.0))
                    merged.append([{"item_id": i, "containment": c} for i, c in sorted(best.items())])
                yield batch.set_column(last, batch.schema.field(last), pa.array(merged, batch.schema.field(last).type))

        out = out.mapInArrow(search, schema)
    return out


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles that the document holds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_test_items(docs, read_table(spark, tables, "benchmark"))
    return found.select("doc_id", F.inline("test_items"))
