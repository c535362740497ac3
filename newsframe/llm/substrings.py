"""Removing passages that already stand elsewhere, with difference-cover anchors.

A passage counts from ``size`` words on. Hashing every window of that size would move more data
than the texts hold. Instead shorter windows, the anchors, are hashed only at places whose
number modulo a period lies in a difference cover. Such a set holds, for any two places, a step
that takes both into it; so two equal passages always share an anchor at the same distance from
their starts. Anchors that occur once rule out most of the corpus. Around the others matches are
extended to full windows, of which all but the first go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.buckets import bucket_count, buckets, by_bucket, deal
from newsframe.llm.near_duplicates import text_ids
from newsframe.llm.words import Words, mix, pieces, split_words
from newsframe.sources.tables import read_table

PASSAGE_WORDS = 20
#: Perfect difference sets: every difference modulo the period occurs once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
_NO_ID = -(1 << 63)
_REPEATED, _KNOWN = 0, 1
#: Places a task holds before it passes them on.
_HELD = 2_000_000


def cover_for(size: int) -> tuple[int, np.ndarray, int]:
    """Period, cover as a mask and anchor length for passages of ``size`` words."""
    period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * size)
    mask = np.zeros(period, bool)
    mask[list(COVERS[period])] = True
    return period, mask, size - period + 1


def _places(words: Words) -> np.ndarray:
    return np.arange(len(words.start)) - words.first[words.text_of]


def _send(hashes: np.ndarray, doc: np.ndarray, spot: np.ndarray, n_buckets: int, short: bool) -> Iterator[pa.RecordBatch]:
    """The first of equal values with its hash; the others are known to repeat and travel on their own, by document."""
    order = np.lexsort((spot, doc, hashes))
    hashes, doc, spot = hashes[order], doc[order], spot[order]
    again = np.append(False, hashes[1:] == hashes[:-1])
    first = ~again
    own = hashes[first] // np.uint64(n_buckets)
    # Anchors only narrow the search, so half a hash does for them; windows decide.
    own = (own & np.uint64(0x7FFFFFFF)).astype(np.int32) if short else own.view(np.int64)
    bucket = (hashes % np.uint64(n_buckets)).astype(np.int64)
    yield deal(bucket[first], {"hash": own, "doc": doc[first], "spot": spot[first]}, _REPEATED)
    known = again | np.append(again[1:], False) if short else again
    if known.any():
        yield deal(_doc_bucket(doc[known], n_buckets), {"hash": np.zeros(known.sum(), own.dtype), "doc": doc[known], "spot": spot[known]}, _KNOWN)


def _repeats(sent: DataFrame, n_buckets: int, but_first: bool, gap: int) -> DataFrame:
    """Runs of places whose hash occurs more than once: ``doc``, ``since`` and ``upto`` (lists, inclusive).

    ``but_first`` leaves out the first place of each hash. Places up to ``gap`` apart are one run.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Places of several buckets leave together: fewer, fuller rows.
        docs, spots, held = [], [], 0

        def send() -> pa.RecordBatch:
            doc, at = np.concatenate(docs), np.concatenate(spots).astype(np.int64)
            order = np.lexsort((at, doc))
            return deal(_doc_bucket(doc[order], n_buckets), {"doc": doc[order], "spot": at[order]})

        for values in buckets(batches, ["hash", "doc", "spot"]):
            if _REPEATED in values:
                hashes, doc, at = values[_REPEATED]
                order = np.lexsort((at, doc, hashes))
                hashes = hashes[order]
                again = np.append(False, hashes[1:] == hashes[:-1])
                if not but_first:
                    again |= np.append(again[1:], False)
                docs.append(doc[order][again])
                spots.append(at[order][again])
                held += len(docs[-1])
            if _KNOWN in values:
                docs.append(values[_KNOWN][1])
                spots.append(values[_KNOWN][2])
                held += len(docs[-1])
            if held >= _HELD:
                yield send()
                docs, spots, held = [], [], 0
        if held:
            yield send()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in buckets(batches, ["doc", "spot"]):
            doc, at = values[0]
            order = np.lexsort((at, doc))
            doc, at = doc[order], at[order]
            starts = np.append(True, (doc[1:] != doc[:-1]) | (at[1:] - at[:-1] > gap))
            doc, since, upto = doc[starts], at[starts], at[np.append(starts[1:], True)]
            found, inverse = np.unique(doc, return_inverse=True)
            lists = deal(inverse, {"since": since, "upto": upto})
            yield pa.RecordBatch.from_arrays([pa.array(found), lists.column("since"), lists.column("upto")], ["doc", "since", "upto"])

    found = by_bucket(sent).mapInArrow(find, "bucket bigint, kind bigint, doc array<bigint>, spot array<bigint>")
    return by_bucket(found).mapInArrow(join, "doc bigint, since array<bigint>, upto array<bigint>")


def _doc_bucket(doc: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix(doc.view(np.uint64)) % np.uint64(n_buckets)).astype(np.int64)


def _kept(words: Words, removed: np.ndarray, text: int) -> bytes:
    """The words of a text that stay, joined by one space."""
    a, b = words.first[text], words.first[text + 1]
    stay = np.flatnonzero(~removed[a:b]) + a
    if len(stay) == b - a and len(stay) and words.end[b - 1] - words.start[a] == (words.end[a:b] - words.start[a:b]).sum() + b - a - 1:
        return words.data[words.start[a] : words.end[b - 1]].tobytes().translate(_ONE_SPACE)
    data = words.data
    return b" ".join(data[s:e].tobytes() for s, e in zip(words.start[stay], words.end[stay], strict=True))


_ONE_SPACE = bytes(0x20 if 0x09 <= i <= 0x0D else i for i in range(256))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = PASSAGE_WORDS) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs``.

    A word goes when it lies in a window of ``size`` words that also starts earlier: in a
    document with a smaller key, or earlier in the same one. Windows are judged on the texts as
    given. Null and short texts lose nothing; a null key counts as the smallest. Rows with the
    same key and text are one document and have equal results; different texts of one key are
    ordered by a hash.
    """
    period, cover, anchor = cover_for(size)
    n = bucket_count(docs.sparkSession)
    # Used three times with the same layout, so Spark shuffles the texts once.
    laid = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_ID)).alias("doc"), F.col(key).alias("key"), F.col(text).alias("text")).repartition("doc")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            at, hashes = words.windows(words.hashes(), anchor)
            place = _places(words)[at] if len(at) else at
            chosen = cover[place % period]
            if chosen.any():
                doc = batch.column("doc").to_numpy()[words.text_of[at[chosen]]]
                yield from _send(hashes[chosen], doc, place[chosen].astype(np.int32), n, True)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            at, hashes = words.windows(words.hashes(), size)
            if not len(at):
                continue
            near = np.zeros(len(words.start) + 1, np.int64)
            owner, since, upto = _runs(batch)
            # Runs may come from another text with the same key.
            last = words.counts[owner]
            np.add.at(near, words.first[owner] + np.clip(since - period + 1, 0, last), 1)
            np.add.at(near, words.first[owner] + np.minimum(upto + 1, last), -1)
            chosen = np.cumsum(near)[at] > 0
            if chosen.any():
                of = words.text_of[at[chosen]]
                twin = (text_ids(words) >> np.uint64(33)).astype(np.int64) << 32
                yield from _send(hashes[chosen], batch.column("doc").to_numpy()[of], twin[of] | _places(words)[at[chosen]], n, False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            owner, since, upto = _runs(batch)
            own = since >> 32 == (text_ids(words) >> np.uint64(33)).astype(np.int64)[owner]
            begin = words.first[owner[own]]
            depth = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(depth, begin + (since[own] & 0xFFFFFFFF), 1)
            np.add.at(depth, begin + (upto[own] & 0xFFFFFFFF) + size, -1)
            removed = np.cumsum(depth)[:-1] > 0
            gone = np.append(0, np.cumsum(removed))
            kept = pa.array([_kept(words, removed, d) for d in range(batch.num_rows)], pa.binary()).cast(pa.string())
            lost = gone[words.first[1:]] - gone[words.first[:-1]]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(words.counts), pa.array(lost), kept], [key, "n_words", "n_removed", "kept_text"])

    shared = _repeats(laid.mapInArrow(anchors, "bucket bigint, kind bigint, hash array<int>, doc array<bigint>, spot array<int>"), n, False, period)
    candidates = laid.join(shared, "doc")
    earlier = _repeats(candidates.mapInArrow(windows, "bucket bigint, kind bigint, hash array<bigint>, doc array<bigint>, spot array<bigint>"), n, True, size)
    kind = docs.schema[key].dataType.simpleString()
    return laid.join(earlier, "doc", "left").mapInArrow(cut, f"`{key}` {kind}, n_words bigint, n_removed bigint, kept_text string")


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, first and last place of every run."""
    sizes = batch.column("since").value_lengths().fill_null(0).to_numpy()
    since, upto = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("since", "upto"))
    return np.repeat(np.arange(batch.num_rows), sizes), since, upto


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of twenty words that stand in an earlier one."""
    left = remove_repeated_passages(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
