"""Sentence graphs, rank propagation, Spearman correlation and the hot-news step."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from newsframe.plans import sentences
from newsframe.plans.behaviour import link_contributions
from tests.tables import news_tables


def test_overlap_and_rank_worked_example(spark):
    # Sentences a a b, a a c and y z, written as Han characters.
    d = news_tables(spark, [(1, None, None, None, "甲甲乙。甲甲丙！丁戊？")], [], [])
    sim = {(r.src, r.dst): (r.overlap, r.similarity) for r in sentences.sentence_similarity(spark, d).collect()}
    assert sim == {(0, 1): (2, pytest.approx(2 / (2 * math.log(3)))), (1, 0): (2, pytest.approx(2 / (2 * math.log(3))))}
    ranks = {r.sentence_index: r.score for r in sentences.sentence_rank(spark, d).collect()}
    assert ranks == pytest.approx({0: 1.0, 1: 1.0, 2: 0.15})


def test_one_token_sentences_have_no_edge(spark):
    d = news_tables(spark, [(1, None, None, None, "甲。甲。")], [], [])
    assert sentences.sentence_similarity(spark, d).count() == 0
    assert [r.score for r in sentences.sentence_rank(spark, d).collect()] == pytest.approx([0.15, 0.15])


def test_sentence_rank_matches_power_iteration(spark, sf0001):
    edges = sentences.sentence_similarity(spark, sf0001).collect()
    nodes = [(r.article_id, r.sentence_index) for r in sentences.split_sentences(spark, sf0001).collect()]
    out = defaultdict(float)
    for e in edges:
        out[(e.article_id, e.src)] += e.similarity
    rank = {n: 1.0 for n in nodes}
    for _ in range(10):
        incoming = defaultdict(float)
        for e in edges:
            incoming[(e.article_id, e.dst)] += e.similarity / out[(e.article_id, e.src)] * rank[(e.article_id, e.src)]
        rank = {n: 0.15 + 0.85 * incoming[n] for n in nodes}
    got = {(r.article_id, r.sentence_index): r.score for r in sentences.sentence_rank(spark, sf0001).collect()}
    assert got.keys() == rank.keys()
    for k, v in rank.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_sentence_links_are_never_shuffled(spark):
    rows = spark.createDataFrame([(1, 0, ["a", "b"]), (1, 1, ["a", "c"])], "article_id long, sentence_index int, tokens array<string>")
    plan = sentences.similarity_edges(rows)._jdf.queryExecution().sparkPlan().toString()
    edges = sentences.similarity_edges(rows)
    assert edges.count() == 2 and "Join" not in plan
    assert edges._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_links_are_never_sorted_for_ranks(spark):
    rows = spark.createDataFrame([(1, 0, ["a", "b"]), (1, 1, ["a", "c"])], "article_id long, sentence_index int, tokens array<string>")
    ranks = sentences.importance(rows)
    assert "FlatMapGroups" not in ranks._jdf.queryExecution().sparkPlan().toString()
    assert {r.sentence_index: r.score for r in ranks.collect()} == pytest.approx({0: 1.0, 1: 1.0})


def test_overlap_of_articles_with_more_words_than_multiplied_at_once(spark, monkeypatch):
    texts = [["a", "a", "b", "c"], ["a", "a", "a", "d"], ["d", "c", "b", "a"], ["e", "f"]]
    rows = spark.createDataFrame([(k, i, t) for k in (1, 2) for i, t in enumerate(texts)], "article_id long, sentence_index int, tokens array<string>")
    monkeypatch.setattr(sentences, "WORDS_AT_ONCE", 2)
    got = {(r.article_id, r.src, r.dst): r.overlap for r in sentences.similarity_edges(rows).collect()}
    shared = {(i, j): sum((Counter(a) & Counter(b)).values()) for i, a in enumerate(texts) for j, b in enumerate(texts) if i != j}
    assert got == {(k, *pair): n for k in (1, 2) for pair, n in shared.items() if n}


def test_similarity_is_symmetric_multiset_overlap(spark, sf0001):
    sents = {(r.article_id, r.sentence_index): r.tokens for r in sentences.split_sentences(spark, sf0001).collect()}
    ignored = set(sentences.OVERLAP_IGNORED)
    for r in sentences.sentence_similarity(spark, sf0001).limit(500).collect():
        a = Counter(t for t in sents[(r.article_id, r.src)] if t not in ignored)
        b = Counter(t for t in sents[(r.article_id, r.dst)] if t not in ignored)
        assert r.overlap == sum((a & b).values())
        assert r.similarity == pytest.approx(r.overlap / (math.log(sum(a.values())) + math.log(sum(b.values()))))


def test_link_contributions_sum_to_one(spark, sf001):
    total = defaultdict(float)
    for r in link_contributions(spark, sf001).collect():
        total[r.src] += r.contribution
    assert all(v == pytest.approx(1.0) for v in total.values())


def _z(v):
    r = pd.Series(v, dtype="float64").rank(method="average").to_numpy()
    r -= r.mean()
    n = np.linalg.norm(r)
    return r / n if n > 0 else None
