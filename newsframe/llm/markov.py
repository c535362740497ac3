"""Language-model scores from a hidden Markov model trained on the whole corpus.

Hidden states learn which words keep company. Frequent words have a probability in every state;
the rest share one symbol per state and are told apart by their counts in the training texts.
Training is Baum-Welch: every partition runs forward and backward over its texts and returns
expected counts, which Spark adds up. A score is the exact probability of a whole text, by the
scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.buckets import bucket_count, buckets, by_bucket, deal
from newsframe.llm.samples import LONGEST_SAMPLE_TEXT, held_out
from newsframe.llm.words import pieces, split_words
from newsframe.session import cut_lineage
from newsframe.sources.tables import read_table

STATES = 8
#: At most so many words have probabilities of their own; the table of them is what tasks are sent.
FREQUENT_WORDS = 10_000
#: Passes of Baum-Welch over all training texts, after a start on a bounded sample.
PASSES = 2
SAMPLE_TEXTS = 400
SAMPLE_PASSES = 15
#: Texts are read in stretches of so many tokens side by side.
STRETCH = 64
_END = np.uint64(0xE4D0F7E87)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's tokens (its words in lower case, then one end) and their bounds."""
    words = split_words(texts, lower=True)
    return np.insert(words.hashes(), words.first[1:], _END), words.first + np.arange(len(words.first))


def _stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first token and length of every stretch, in order."""
    n = -(-np.diff(bounds) // STRETCH)
    text = np.repeat(np.arange(len(n)), n)
    start = bounds[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    return text, start, np.minimum(STRETCH, bounds[text + 1] - start)


@dataclass
class HiddenMarkov:
    """``words`` are the hashes of frequent words, sorted; the last column of ``emit`` is every other word."""

    words: np.ndarray
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, words: np.ndarray, counts: np.ndarray, rest: int, states: int = STATES) -> HiddenMarkov:
        share = np.append(counts, rest + 1.0)
        emit = share * np.random.default_rng(8).uniform(0.5, 1.5, (states, len(share)))
        move = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
        return cls(words, np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def expected_counts(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of starts, moves and emissions, in one row for each state; stretches count as texts."""
        seen = self.symbols(hashes)
        _, first, length = _stretches(bounds)
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        states, steps = len(self.start), int(length[0])
        active = [int(np.searchsorted(-length, -t, "left")) for t in range(steps)]
        forward, scale = [], []
        for t in range(steps):
            a = self.start if t == 0 else forward[-1][: active[t]] @ self.move
            a = a * self.emit.T[seen[first[: active[t]] + t]]
            scale.append(a.sum(axis=1, keepdims=True))
            forward.append(a / scale[-1])
        moves, posterior = np.zeros((states, states)), np.empty((len(seen), states))
        back = np.ones((active[-1], states))
        for t in range(steps - 1, -1, -1):
            if len(back) < active[t]:
                back = np.concatenate([back, np.ones((active[t] - len(back), states))])
            at = first[: active[t]] + t
            posterior[at] = forward[t] * back
            if t:
                ahead = self.emit.T[seen[at]] * back / scale[t]
                moves += forward[t - 1][: active[t]].T @ ahead
                back = ahead @ self.move.T
        emitted = np.stack([np.bincount(seen, posterior[:, k], self.emit.shape[1]) for k in range(states)])
        return np.concatenate([posterior[first].sum(axis=0)[:, None], moves * self.move, emitted], axis=1)

    def updated(self, counts: np.ndarray) -> HiddenMarkov:
        """The model that these counts make likeliest, a little smoothed so that nothing becomes impossible."""
        states = len(self.start)
        start, move, emit = counts[:, 0] + 1, counts[:, 1 : 1 + states] + 1, counts[:, 1 + states :]
        emit = emit + 0.5 * emit.sum(axis=0) / max(1.0, emit.sum()) + 1e-3
        return HiddenMarkov(self.words, start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))

    def log_likelihood(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural logarithm of each text's exact probability.

        A stretch becomes the product of its step matrices, all stretches at once; the forward
        vector of a text then passes through its stretches in order.
        """
        seen = self.symbols(hashes)
        top = self.emit.max(axis=0)
        likely = (self.emit / top).T
        text, first, length = _stretches(bounds)
        order = np.argsort(-length, kind="stable")
        states = len(self.start)
        through = np.tile(np.eye(states), (len(first), 1, 1))
        logs = np.zeros(len(first))
        by_length = length[order]
        begins = np.append(True, text[1:] != text[:-1])[order] if len(text) else np.zeros(0, bool)
        for t in range(int(by_length[0]) if len(order) else 0):
            n = int(np.searchsorted(-by_length, -t, "left"))
            moved = (through[:n].reshape(-1, states) @ self.move).reshape(n, states, states)
            if t == 0:  # no move leads to a text's first token
                moved[begins] = np.eye(states)
            through[:n] = moved * likely[seen[first[order[:n]] + t]][:, None, :]
            if t % 16 == 15:
                size = through[:n].max(axis=(1, 2))
                through[:n] /= size[:, None, None]
                logs[:n] += np.log(size)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        vector = np.tile(self.start, (len(bounds) - 1, 1))
        total = np.add.reduceat(np.log(top)[seen], bounds[:-1]) if len(seen) else np.zeros(0)
        begin = np.searchsorted(text, np.arange(len(bounds)))
        n = np.diff(begin)
        longest = np.argsort(-n, kind="stable")
        for step in range(int(n.max(initial=0))):
            now = longest[: int(np.searchsorted(-n[longest], -step, "left"))]
            at = place[begin[now] + step]
            v = np.einsum("di,dij->dj", vector[now], through[at])
            size = v.sum(axis=1)
            vector[now] = v / size[:, None]
            total[now] += np.log(size) + logs[at]
        return total


def count_tokens(docs: DataFrame, n_buckets: int, text: str = "text") -> DataFrame:
    """Every token of ``docs`` with its count, packed: one row for each bucket of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            found, n = np.unique(tokens(batch.column(text))[0], return_counts=True)
            yield deal((found % np.uint64(n_buckets)).astype(np.int64), {"hash": found.view(np.int64), "n": n})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in buckets(batches, ["hash", "n"]):
            found, at = np.unique(values[0][0], return_inverse=True)
            n = np.bincount(at, values[0][1]).astype(np.int64)
            yield deal((found.view(np.uint64) % np.uint64(n_buckets)).astype(np.int64), {"hash": found, "n": n})

    schema = "bucket bigint, kind bigint, hash array<bigint>, n array<bigint>"
    return by_bucket(docs.select(text).mapInArrow(count, schema)).mapInArrow(add, schema)


def frequent_words(counted: DataFrame, limit: int = FREQUENT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and counts of the most frequent words of :func:`count_tokens`, ``limit`` at most.

    Words of about the same frequency are taken together or not at all, so none has to be
    ranked against all others in one place.
    """
    each = counted.select(F.explode(F.arrays_zip("hash", "n")).alias("word")).select("word.*").withColumn("level", F.floor(F.log2("n") * 16).cast("int"))
    levels = sorted(each.groupBy("level").count().collect(), reverse=True)
    total = np.cumsum([r["count"] for r in levels])
    taken = int((total <= limit).sum())
    top = each.where(F.col("level") >= levels[taken - 1].level).select("hash", "n").toArrow() if taken else each.limit(0).toArrow()
    words, counts = top.column("hash").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = words.argsort()
    return words[order], counts[order]


def fit_markov(docs: DataFrame, words: np.ndarray, counts: np.ndarray, rest: int, text: str = "text", passes: int = PASSES) -> HiddenMarkov:
    """Baum-Welch over all of ``docs``. The driver holds the model and a start sample, both of bounded size."""
    model = HiddenMarkov.initial(words, counts, rest)
    sample = docs.where(F.length(text) <= LONGEST_SAMPLE_TEXT).select(text).orderBy(F.xxhash64(text), text).limit(SAMPLE_TEXTS).toArrow()
    hashes, bounds = tokens(sample.column(text).combine_chunks())
    for _ in range(SAMPLE_PASSES if len(hashes) else 0):
        model = model.updated(model.expected_counts(hashes, bounds))
    for _ in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(shared.value.start), 1 + len(shared.value.start) + shared.value.emit.shape[1]))
            for batch in pieces(batches, text):
                total += shared.value.expected_counts(*tokens(batch.column(text)))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

        gathered = docs.select(text).mapInArrow(expect, "at bigint, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros((len(model.start), 1 + len(model.start) + model.emit.shape[1]))
        total.ravel()[gathered.column("at").to_numpy()] = gathered.column("n").to_numpy()
        model = model.updated(total)
    return model


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every row of ``docs``.

    ``score`` is the log10 probability of the whole text under the model trained on ``training``,
    ``base_score`` that under smoothed single-word counts. Null and empty texts consist of their
    end alone. Rows with the same key and text have equal scores; none is lost or merged.
    """
    spark = docs.sparkSession
    n_buckets = bucket_count(spark)
    counted = cut_lineage(count_tokens(training, n_buckets, text))
    sizes = counted.select(F.aggregate("n", F.lit(0).cast("bigint"), lambda s, x: s + x).alias("tokens"), F.size("n").alias("kinds"))
    all_tokens, kinds = (x or 0 for x in sizes.agg(F.sum("tokens"), F.sum("kinds")).first())
    words, counts = frequent_words(counted)
    rest = all_tokens - int(counts.sum())
    model = spark.sparkContext.broadcast((fit_markov(training, words, counts, rest, text), np.append(counts, 0)))
    rows = docs.select(F.col(key), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        markov, known = model.value
        for batch in pieces(batches):
            hashes, bounds = tokens(batch.column("text"))
            seen = markov.symbols(hashes)
            add = lambda values: pa.array(np.add.reduceat(values, bounds[:-1]))
            own = np.where(seen < len(markov.words), np.log10(known[seen] + 1.0), 0.0)
            columns = [pa.array(np.diff(bounds)), add((seen < len(markov.words)).astype(np.int64)), add(own), pa.array(markov.log_likelihood(hashes, bounds) / np.log(10))]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("row"), *columns], [key, "row", "n_tokens", "n_frequent", "logs", "likelihood"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, bounds = tokens(batch.column("text"))
            rare = model.value[0].symbols(hashes) == len(model.value[0].words)
            row = np.repeat(batch.column("row").to_numpy(), np.diff(bounds))[rare]
            hashes = hashes[rare]
            if len(hashes):
                order = np.lexsort((hashes, row))
                hashes, row = hashes[order], row[order]
                first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])))
                n = np.diff(np.append(first, len(hashes)))
                yield deal((hashes[first] % np.uint64(n_buckets)).astype(np.int64), {"hash": hashes[first].view(np.int64), "n": n, "row": row[first]}, 1)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in buckets(batches, ["hash", "n", "row"]):
            if 1 not in values:
                continue
            hashes, n, row = values[1]
            order = np.lexsort((hashes, row))
            hashes, n, row = hashes[order], n[order], row[order]
            # Copies of a row ask the same; one answer does for all.
            once = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))
            hashes, n, row = hashes[once], n[once], row[once]
            count = np.zeros(len(hashes), np.int64)
            if 0 in values:
                at = np.minimum(np.searchsorted(values[0][0], hashes), len(values[0][0]) - 1)
                count = np.where(values[0][0][at] == hashes, values[0][1][at], 0)
            yield sums(row, n * np.log10(count + 1.0), n * (count > 0))

    def sums(row: np.ndarray, logs: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
        """Totals of each row of ``docs``, dealt by row."""
        found, at = np.unique(row, return_inverse=True)
        columns = {"row": found, "logs": np.bincount(at, logs), "known": np.bincount(at, known).astype(np.int64)}
        return deal((found.view(np.uint64) % np.uint64(n_buckets)).astype(np.int64), columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in buckets(batches, ["row", "logs", "known"]):
            total = sums(*values[0])
            yield pa.RecordBatch.from_arrays([total.column(c).flatten() for c in ("row", "logs", "known")], ["row", "rare_logs", "rare_known"])

    schema = "bucket bigint, kind bigint, hash array<bigint>, n array<bigint>, row array<bigint>"
    vocabulary = counted.withColumn("row", F.array().cast("array<bigint>"))
    answers = by_bucket(vocabulary.union(rows.mapInArrow(ask, schema))).mapInArrow(answer, "bucket bigint, kind bigint, row array<bigint>, logs array<double>, known array<bigint>")
    rare = by_bucket(answers).mapInArrow(add_up, "row bigint, rare_logs double, rare_known bigint")
    kind = docs.schema[key].dataType.simpleString()
    scored = rows.mapInArrow(score, f"`{key}` {kind}, row bigint, n_tokens bigint, n_frequent bigint, logs double, likelihood double").join(rare, "row", "left")
    logs = F.coalesce("rare_logs", F.lit(0.0))
    # Each rare word's share of their common symbol; one more stands for words never seen.
    share = np.log10(rest + kinds - len(words) + 1.0)
    return scored.select(
        key,
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * float(np.log10(all_tokens + kinds + 1.0))).alias("base_score"),
        (F.col("likelihood") + logs - (F.col("n_tokens") - F.col("n_frequent")) * float(share)).alias("score"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scores = score_texts(docs, docs.where(~held_out(7, 2)))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
