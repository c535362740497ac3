"""Packing, hard negatives and ranked search against plain Python, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsframe.llm.negatives import hard_negatives
from newsframe.llm.packing import CONTEXTS, TOKENIZER_FILE, deal_steps, pack, pack_documents
from newsframe.llm.search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {a: a + 32 for a in range(65, 91)}


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _odd_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["It's", "Ünï", "3.14,", "a.b", "été", "<|endoftext|>", " x y", "don't.", "中文。", "😀!", "ÇA", "end", "x=1;"]
    out: list[str | None] = [None, "", " \n\t", "one", *words, "A. B"]
    out += [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(60)]
    return [*out, " ".join(rng.choices(words, k=9000)), "same text", "same text"]


def test_packed_pieces_hold_every_token_once(spark, definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    rows = [(i, t, "kept apart") for i, t in enumerate(_odd_texts())] + [(None, "no key", ""), (3, "one", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(3)
    got = pack_documents(docs, definition, group_bytes=50_000).collect()

    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t, _ in rows)
    by_doc = defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) // 4 > 0
        by_doc[r.doc_id].append(r)
    for key, n in Counter(i for i, _, _ in rows).items():
        pieces = sorted(by_doc[key], key=lambda r: r.start)
        if n == 1:
            ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4")
            assert (key, tuple(ids.tolist())) in expected and all(r.doc_tokens == len(ids) for r in pieces)
            assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        else:
            assert sum(r.length for r in pieces) == sum(len(ids) for i, ids in expected.elements() if i == key)

    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) <= CONTEXTS[-1] and len({r.step for r in pieces}) == 1
    unfilled = {s >> 24 for s, pieces in sequences.items() if sum(r.length for r in pieces) not in CONTEXTS}
    assert len(unfilled) == sum(sum(r.length for r in pieces) not in CONTEXTS for pieces in sequences.values())


def test_an_empty_table_has_no_pieces(spark, definition):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), definition).collect() == []


@pytest.mark.parametrize("lengths", [[1], [4096], [4095, 2], [512] * 9, [3000] * 7, [1, 1, 1], list(range(1, 4097, 7))])
def test_sequences_are_full_but_for_one(lengths):
    sequences = pack(np.array(lengths))
    covered = sorted((item, at + k) for s in sequences for item, at, n in s for k in range(n))
    assert covered == [(item, k) for item, n in enumerate(lengths) for k in range(n)]
    assert sum(sum(n for _, _, n in s) not in CONTEXTS for s in sequences) <= 1


def test_documents_are_packed_whole_in_windows_of_several_lengths_and_even_steps():
    lengths = np.exp(np.random.default_rng(1).normal(6.3, 0.9, 3000)).astype(int).clip(1, 4096)
    sequences = pack(lengths)
    tokens = np.array([sum(n for _, _, n in s) for s in sequences])
    assert sum(len(s) for s in sequences) < 1.01 * len(lengths) and len(set(tokens)) >= 3
    step = deal_steps(sequences)
    cost = np.bincount(step, [sum(n * n for _, _, n in s) for s in sequences])
    size = np.bincount(step, tokens)
    assert size.max() - size.min() <= 2 * 4096 and cost.max() < 1.15 * cost.mean()


def _vector_rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(0.05, 0.3, 6)], int(i % 3)) for i in range(400)]
    rows += [(400 + i, [0.25] * 6, i % 3) for i in range(30)]  # ties
    return rows + [(500, None, 1), (520, [0.1] * 6, None), (540, [0.1, None] + [0.1] * 4, 1), (560, [float("nan")] * 6, 1), (580, [float("inf")] * 6, 1), (600, [], 1), (620, [0.5] * 3, 2), (640, [0.0] * 6, 0), (None, [0.1] * 6, 0)]


def test_hard_negatives_equal_brute_force(spark):
    rows = _vector_rows()
    table = spark.createDataFrame([(*r, "kept apart") for r in rows], "vec_id bigint, embedding array<double>, label int, score string").repartition(3)
    got = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 20 == 0).collect()))
    held = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for a, (v, label) in held.items():
        if a % 20:
            continue
        scores = sorted(((-sum(x * y for x, y in zip(v, w, strict=True)), i) for i, (w, _) in held.items() if len(w) == len(v)))
        for p, positive in [x for x in scores if held[x[1]][1] == label and x[1] != a][:5]:
            hard = [x for x in scores if held[x[1]][1] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
            expected += [(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(hard, 1)]
    assert got == sorted(expected) and got


def test_no_vectors_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"), F.lit(True)).collect() == []


def _brute_search(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    terms = [(i, Counter(TERM.findall((t or "").translate(ASCII_LOWER)))) for i, t in docs]
    n_docs, total = sum(1 for _, c in terms if c), sum(sum(c.values()) for _, c in terms)
    out = []
    for item, text in items:
        scores = []
        for i, c in terms:
            length = 25 + 75 * sum(c.values()) * n_docs // max(1, total)
            score = 0
            for t in TERM.findall((text or "").translate(ASCII_LOWER)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in terms) + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * length))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("item_bytes", [1 << 20, 300])
def test_search_equals_brute_force(spark, item_bytes):
    rng = random.Random(9)
    words = [f"W{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["Ñu", "ñu", "中文"]
    docs = [(i, " -".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(300)]
    docs += [(300 + i, "copy of one text") for i in range(25)] + [(400, None), (401, ""), (402, "?!"), (403, "long " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)] + [(30, "one copy, copy"), (31, None), (32, ""), (33, "absent"), (34, "LONG")]
    table = spark.createDataFrame([(*d, "kept apart") for d in docs], "doc_id bigint, text string, score string").repartition(4)
    asked = spark.createDataFrame(items + items[:3], "item_id bigint, text string")
    assert sorted(map(tuple, best_documents(table, asked, item_bytes=item_bytes).collect())) == _brute_search(docs, items)


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert best_documents(docs, items).collect() == []
    assert best_documents(spark.createDataFrame([(1, "a b")], docs.schema), items.limit(0)).collect() == []
