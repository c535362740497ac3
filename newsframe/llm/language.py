"""Language identification with Bloom filters whose slots hold one bit per language.

Every byte n-gram that is typical of a language is entered in a table of bit masks: bit
``l`` of a slot is set when language ``l`` has an n-gram there. Looking an n-gram up in
several slots and combining the masks with AND returns all languages containing it at once.
For a text, the hits of each language are counted, the share expected from false positives
is taken off, and the language with the largest share left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.samples import held_out, labelled_sample
from newsframe.llm.words import LOWER, SPACE, mix, pieces, sums_by_text, text_bytes, with_fields
from newsframe.sources.tables import read_table

NO_LANGUAGE = "und"
_GRAM = 4
#: Bytes of sampled text, about, whose n-grams are held at once while counting: the driver counts them.
COUNTED_BYTES = 1 << 20


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all four-byte sequences of each text (A-Z as a-z, white space as one kind), and the bounds of each text's."""
    data, offsets = text_bytes(texts)
    data = np.where(SPACE[data], np.uint8(32), LOWER[data])
    if len(data) < _GRAM:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    n = len(data) - _GRAM + 1
    codes = np.zeros(n, np.uint32)
    for i in range(_GRAM):
        codes |= data[i : i + n].astype(np.uint32) << np.uint32(8 * i)
    keep = np.ones(n, bool)
    for i in range(1, _GRAM):
        cut = offsets[1:-1] - i
        keep[cut[(cut >= 0) & (cut < n)]] = False
    total = np.zeros(n + 1, np.int64)
    np.cumsum(keep, out=total[1:])
    return codes[keep], total[np.minimum(offsets, n)]


def gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct four-byte sequences of all texts and how often each occurs, counted a few texts at a time."""
    grams, n = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for piece in pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text", COUNTED_BYTES):
        more, times = np.unique(byte_grams(piece.column("text"))[0], return_counts=True)
        grams, at = np.unique(np.concatenate([grams, more]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n, times]), len(grams)).astype(np.int64)
    return grams, n


@dataclass
class LanguageFilters:
    """``masks[w, slot]`` holds the bits of languages ``64 * w`` and on; ``false_rate`` each language's share of false hits."""

    names: list[str]
    masks: np.ndarray
    probes: int
    false_rate: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[str], slot_bits: int = 20, probes: int = 2, contrast: float = 0.2) -> LanguageFilters:
        """An n-gram is typical of a language when it occurs twice or more in it, at ``contrast`` or more of its highest frequency in any language."""
        names = sorted(set(labels))
        counts = []
        for name in names:
            chosen = texts.filter(pa.array([x == name for x in labels]))
            grams, n = gram_counts(chosen)
            counts.append((grams, n, n / max(1, n.sum())))
        every = np.unique(np.concatenate([c[0] for c in counts])) if counts else np.zeros(0, np.uint32)
        top = np.zeros(len(every))
        for grams, _, share in counts:
            at = np.searchsorted(every, grams)
            top[at] = np.maximum(top[at], share)
        masks = np.zeros((max(1, -(-len(names) // 64)), 1 << slot_bits), np.uint64)
        rates = []
        for i, (grams, n, share) in enumerate(counts):
            typical = grams[(n >= 2) & (share >= contrast * top[np.searchsorted(every, grams)])]
            for slots in cls._slots(typical, probes, slot_bits):
                masks[i // 64, slots] |= np.uint64(1 << i % 64)
            rates.append(np.mean(masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) ** probes)
        return cls(names, masks, probes, np.array(rates))

    @staticmethod
    def _slots(grams: np.ndarray, probes: int, slot_bits: int) -> list[np.ndarray]:
        h = mix(grams.astype(np.uint64))
        return [(h >> np.uint64(k * slot_bits) & np.uint64((1 << slot_bits) - 1)).astype(np.int64) for k in range(probes)]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the winner's corrected share of the text's n-grams."""
        grams, first = byte_grams(texts)
        slots = self._slots(grams, self.probes, int(self.masks.shape[1]).bit_length() - 1)
        total = np.maximum(1, np.diff(first))
        share = np.zeros((len(texts), len(self.names)))
        for w, masks in enumerate(self.masks):
            found = masks[slots[0]]
            for s in slots[1:]:
                found &= masks[s]
            for i in range(64 * w, min(len(self.names), 64 * w + 64)):
                hits = sums_by_text((found >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64), first) / total
                share[:, i] = (hits - self.false_rate[i]) / max(1e-9, 1 - self.false_rate[i])
        share[np.diff(first) == 0] = 0
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.names:
            return [NO_LANGUAGE] * len(texts), np.zeros(len(texts))
        best = share.argmax(axis=1)
        score = np.where(letters, np.clip(share.max(axis=1), 0, 1), 0.0)
        return [self.names[b] if ok else NO_LANGUAGE for b, ok in zip(best, letters, strict=True)], score


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``.

    Null texts and texts without a letter give ``und`` and 0. Texts of under four bytes have
    no n-gram and get the first language with score 0. Existing columns named ``lang_pred``
    or ``score`` are replaced; rows are neither lost nor merged.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            names, score = shared.value.predict(batch.column(text))
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(score))

    return docs.mapInArrow(label, with_fields(docs, "lang_pred string, score double"))


def fit_language_filters(docs: DataFrame, sample_rows: int = 6000) -> LanguageFilters:
    """Learn from at most ``sample_rows`` documents with a ``lang``, spread evenly over the languages."""
    texts, labels = labelled_sample(docs.where(F.col("lang").isNotNull()), "lang", sample_rows)
    filters = LanguageFilters.fit(texts, labels)
    # The driver gives the sample's memory back before the next step.
    del texts
    pa.default_memory_pool().release_unused()
    return filters


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", held_out(4, 2))
    filters = fit_language_filters(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "text", "held_out"), filters).drop("text")
