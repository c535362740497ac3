"""Packing tokenised documents into training sequences of several lengths.

Every document goes to the smallest context size that holds it. The longest context is packed
first and the gaps of its windows are filled from shorter documents, whole ones, until each is
exactly full; then comes the next shorter context with what is left. Only documents longer than
a window are cut, and the last few of a group. Sequences are then dealt into steps of about the
same number of tokens and the same attention cost.

Documents are packed in groups of bounded size, so no task holds more than one group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.graph import whole_groups
from newsframe.llm.words import SPACE, Words, pieces, split_words
from newsframe.sources.tables import read_table

CONTEXTS = (512, 1024, 2048, 4096)
END_ID = 2
#: Text bytes packed together: about a million tokens.
GROUP_BYTES = 3 << 20
#: Tokens of one training step.
STEP_TOKENS = 1 << 16
#: Distinct words whose tokens a worker process remembers, from one task to the next.
REMEMBERED_WORDS = 1_500_000
TOKENIZER_FILE = "word_bpe_49k.json"

_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARK = np.isin(np.arange(256), list(b".,;:!?"))


def _ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from ``start`` on, ``length`` of them, for every span, in a row."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def _units(words: Words) -> Words:
    """Words with punctuation cut from ASCII letters and digits beside it, so that fewer distinct ones remain."""
    data = words.data
    between = np.flatnonzero((_ALNUM[data[:-1]] & _MARK[data[1:]]) | (_MARK[data[:-1]] & _ALNUM[data[1:]])) + 1
    between = between[~np.isin(between, words.offsets)]
    start, end = np.sort(np.append(words.start, between)), np.sort(np.append(words.end, between))
    return Words(data, words.offsets, start, end, np.searchsorted(start, words.offsets))


class TokenMemory:
    """Token ids of texts by a tokenizer that drops white space; each distinct word is tokenised once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.start, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, units: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        raw = units.data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(units.start[first].tolist(), units.end[first].tolist(), strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.place = np.insert(self.place, at, len(self.start) - 1 + np.arange(len(hashes), dtype=np.int32))
        self.start = np.append(self.start, self.start[-1] + np.cumsum([len(x) for x in found]))
        self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(self.start[-1]) - len(self.ids)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin and the last ones end."""
        units = _units(split_words(texts))
        found, first, unit = np.unique(units.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) + len(found) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, found)
        new = np.append(self.hashes, np.uint64(0))[at] != found if len(self.hashes) else np.ones(len(found), bool)
        new |= at == len(self.hashes)
        if new.any():
            self._learn(units, found[new], first[new])
        place = self.place[np.searchsorted(self.hashes, found)][unit]
        length = self.start[place + 1] - self.start[place]
        ids = self.ids[_ragged(self.start[place], length)]
        ends = np.append(0, np.cumsum(length))
        return ids, ends[units.first]


@lru_cache(maxsize=1)
def token_memory(definition: str) -> TokenMemory:
    """The process's one memory of a tokenizer."""
    return TokenMemory(definition)


class _Waiting:
    """Documents not yet packed, by length."""

    def __init__(self, lengths: np.ndarray, longest: int):
        self.stacks: list[list[int]] = [[] for _ in range(longest + 1)]
        for i in np.argsort(lengths, kind="stable")[::-1].tolist():
            self.stacks[lengths[i]].append(i)
        self.count = np.array([len(s) for s in self.stacks])

    def take(self, length: int) -> int:
        self.count[length] -= 1
        return self.stacks[length].pop()

    def put(self, length: int, item: int) -> None:
        self.count[length] += 1
        self.stacks[length].append(item)

    def longest(self, limit: int) -> int:
        """The greatest length up to ``limit`` that waits; 0 if none does."""
        found = self.count[: limit + 1].nonzero()[0]
        return int(found[-1]) if len(found) else 0

    def fitting(self, gap: int) -> int:
        """The length to take next: one that fills the gap alone or with another, else one that leaves room to try again."""
        if self.count[gap]:
            return gap
        have = self.count[:gap] > 0
        pairs = np.flatnonzero(have[1:] & have[:0:-1]) + 1
        pairs = pairs[(2 * pairs != gap) | (self.count[pairs] > 1)]
        return int(pairs[-1]) if len(pairs) else self.longest(gap // 2) or self.longest(gap)


def pack(lengths: np.ndarray, contexts: tuple[int, ...] = CONTEXTS) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (item, first token, tokens) that hold every token of every item once.

    Each sequence is exactly as long as one of ``contexts``, but for at most one. No length may
    exceed the longest context.
    """
    window = contexts[-1]
    waiting = _Waiting(lengths, window)
    begun: dict[int, int] = {}  # the first token still to pack of documents that were cut
    full: dict[int, list[list[tuple[int, int, int]]]] = {c: [] for c in contexts}
    rest: list[tuple[int, int, int]] = []
    for tier in range(len(contexts) - 1, -1, -1):
        while longest := waiting.longest(contexts[tier]):
            if tier and longest <= contexts[tier - 1]:
                break
            taken, gap, size = [], contexts[tier], tier
            while gap:
                length = waiting.fitting(gap) if taken else longest
                if length:
                    item = waiting.take(length)
                    taken.append((item, begun.get(item, 0), length))
                    gap -= length
                elif size + 1 < len(contexts):  # a longer window can take more documents whole
                    gap += contexts[size + 1] - contexts[size]
                    size += 1
                elif waiting.longest(window):  # every document left is longer than the gap
                    length = int(waiting.count.nonzero()[0][0])
                    item = waiting.take(length)
                    at = begun.get(item, 0)
                    taken.append((item, at, gap))
                    begun[item] = at + gap
                    waiting.put(length - gap, item)
                    gap = 0
                else:
                    break
            if gap:
                rest = taken
            else:
                full[contexts[size]].append(taken)
    # One sequence cannot be filled. It takes in full ones, so that little of its window stays empty.
    used = sum(n for _, _, n in rest)
    for context in reversed(contexts):
        while rest and full[context] and used + context <= window:
            rest += full[context].pop()
            used += context
    return [s for c in reversed(contexts) for s in full[c]] + ([rest] if rest else [])


def deal_steps(sequences: list[list[tuple[int, int, int]]], step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """A step for each sequence, so that steps have about equal tokens and attention costs.

    Sequences of one length are dealt from the costliest to the cheapest, back and forth.
    """
    tokens = np.array([sum(n for _, _, n in s) for s in sequences])
    cost = np.array([sum(n * n for _, _, n in s) for s in sequences])
    steps = max(1, round(int(tokens.sum()) / step_tokens))
    turn = np.arange(len(sequences)) % (2 * steps)
    out = np.empty(len(sequences), np.int64)
    out[np.lexsort((-cost, -tokens))] = np.where(turn < steps, turn, 2 * steps - 1 - turn)
    return out


def pack_documents(
    docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", contexts: tuple[int, ...] = CONTEXTS, end_id: int = END_ID, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """The pieces of all documents: ``key``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``step``.

    ``definition`` is the JSON text of a tokenizer that drops white space. ``ids`` holds the
    piece's tokens as little-endian 32-bit numbers; a document's tokens end with ``end_id``, so a
    null or empty text is that one token. Every row of ``docs`` is packed as a document of its
    own, also where keys are null or repeat. In each group of about ``group_bytes`` of text, one
    sequence at most is not exactly as long as one of ``contexts``.
    """
    spark = docs.sparkSession
    window = contexts[-1]
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    size = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    groups = -(-size // group_bytes) or 1
    shared = spark.sparkContext.broadcast(definition)
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = token_memory(shared.value)
        for batch in pieces(batches, "_text"):
            ids, bounds = memory.encode(batch.column("_text"))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            n = np.diff(bounds)
            windows = -(-n // window)
            doc = np.repeat(np.arange(len(n)), windows)
            start = _ragged(np.zeros(len(n), np.int64), windows) * window
            offsets = np.append((bounds[doc] + start), bounds[-1]) * 4
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column("_key").take(pa.array(doc)), pa.array(start), pa.array(n[doc]), packed.cast(pa.binary())], ["_key", "start", "doc_tokens", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, ["group"]):
            ends = np.append(bounds, batch.num_rows) if bounds[-1] != batch.num_rows else bounds
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                chunk = batch.slice(a, b - a)
                ids = chunk.column("ids").to_pylist()
                sequences = pack(np.array([len(x) // 4 for x in ids]), contexts)
                step = np.repeat(deal_steps(sequences), [len(s) for s in sequences])
                number = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
                item, at, length = np.array([p for s in sequences for p in s]).T
                before = np.cumsum(length) - length
                offset = before - before[np.searchsorted(number, number)]
                own = [ids[i][4 * x : 4 * (x + n)] for i, x, n in zip(item.tolist(), at.tolist(), length.tolist(), strict=True)]
                take, group = pa.array(item), int(chunk.column("group")[0].as_py())
                start = chunk.column("start").to_numpy()[item] + at
                columns = [chunk.column("_key").take(take), start, length, pa.array(own, pa.binary()), chunk.column("doc_tokens").take(take), (group << 24) + number, offset, (group << 24) + step]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["_key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "step"])

    chunks = rows.mapInArrow(cut, f"_key {kind}, start bigint, doc_tokens bigint, ids binary")
    # Equal rows of different tasks part here, so copies of one document do not all meet in a group.
    placed = chunks.withColumn("place", F.xxhash64("_key", "start", "ids", F.spark_partition_id()))
    laid = placed.withColumn("group", F.pmod("place", F.lit(groups))).repartition("group").sortWithinPartitions("group", "place")
    out = laid.mapInArrow(fill, f"_key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, step bigint")
    return out.withColumnRenamed("_key", key)


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens; each piece with a checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        packed = pack_documents(read_table(spark, tables, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step")
