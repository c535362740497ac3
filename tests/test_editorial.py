"""Jobs of the news desk against plain Python over the words, sentences and clicks they build on."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from newsframe.functions.dates import parse_pub_day
from newsframe.functions.text import trim_whitespace
from newsframe.plans import behaviour, news, sentences, topics
from newsframe.sources.tables import read_table
from tests.conftest import data_dir

BOTH = pytest.mark.parametrize("sf", ["sf0.01", "odd"])


def _articles(spark, d):
    rows = read_table(spark, d, "articles").select("article_id", trim_whitespace("tag").alias("tag"), parse_pub_day("pub_date").alias("day"), "headline", "content")
    return {r.article_id: r for r in rows.collect()}


def _words(spark, d, column="kept"):
    return {(r.article_id, r.field): r[column] for r in news.segment_news(spark, d).collect()}


def _clicks(spark, d):
    return Counter(r.article_id for r in behaviour.items(spark, d).where("clicked").select("article_id").collect())


def _summaries(spark, d):
    text = {(r.article_id, r.sentence_index): r.sentence for r in sentences.split_sentences(spark, d).collect()}
    scores = defaultdict(list)
    for r in sentences.sentence_rank(spark, d).collect():
        scores[r.article_id].append((-round(r.score, 6), r.sentence_index))
    best = {i: sorted(at for _, at in sorted(s)[:3]) for i, s in scores.items()}
    return {i: (at, [text[i, x] for x in at]) for i, at in best.items()}


@BOTH
def test_hot_words_within_categories(spark, sf):
    d = data_dir(sf)
    words, counts = _words(spark, d), defaultdict(lambda: {"headline": Counter(), "content": Counter()})
    for i, a in _articles(spark, d).items():
        if a.tag and a.content:
            for field in ("headline", "content"):
                counts[a.tag][field].update(words[i, field])
    expected = {}
    for tag, c in counts.items():
        h, b = c["headline"], c["content"]
        scores = sorted((-round(200 * h[w] / h.total() + 100 * b[w] / b.total(), 9), w) for w in h.keys() & b.keys())
        expected |= {(tag, n): (w, pytest.approx(-s)) for n, (s, w) in enumerate(scores[:50], 1)}
    assert {(r.tag, r["rank"]): (r.word, r.score) for r in news.hot_words_by_tag(spark, d).collect()} == expected


def test_topic_shares_of_readers(spark, sf001, tmp_path):
    root = str(tmp_path)
    topics.fit_topic_model(spark, sf001, root)
    topic = {r.article_id: r.cluster for r in topics.topic_model_scoring(spark, sf001, root).select("article_id", "cluster").collect()}
    counts = defaultdict(Counter)
    for r in behaviour.items(spark, sf001).where("clicked").collect():
        if r.article_id in topic:
            counts[r.user_id][topic[r.article_id]] += 1
    got = {r.user_id: (r.clicks, r.shares) for r in topics.reader_topic_affinity(spark, sf001, root).collect()}
    assert got == {u: (c.total(), [c[t] / c.total() for t in range(3)]) for u, c in counts.items()}
