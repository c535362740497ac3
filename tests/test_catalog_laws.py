"""Duplicate search, sketches, layouts and indexing against brute force and their laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsframe.operators.indexing import dense_index
from newsframe.plans import behaviour, catalog, clients
from tests.test_text import JAVA_WS


def _shingle_sets(spark, d):
    out = {}
    for r in spark.read.parquet(f"{d}/articles.parquet").collect():
        if r.content is None:
            continue
        key = "".join(ch for ch in r.content if ch not in JAVA_WS)
        if key:
            out[r.article_id] = {key} if len(key) < 5 else {key[i : i + 5] for i in range(len(key) - 4)}
    return out


def _all_pairs(sets):
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            inter = len(sets[a] & sets[b])
            if inter:
                yield a, b, inter / len(sets[a] | sets[b])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_near_duplicates_equal_all_pairs(spark, sf):
    from tests.conftest import data_dir

    d = data_dir(sf)
    want = {(a, b): j for a, b, j in _all_pairs(_shingle_sets(spark, d)) if j >= 0.8}
    got = {(r.article_a, r.article_b): r.jaccard for r in catalog.near_duplicate_articles(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_approximate_near_duplicates_meet_error_bounds(spark, sf001):
    truth = {(a, b): j for a, b, j in _all_pairs(_shingle_sets(spark, sf001))}
    got = {(r.article_a, r.article_b): r.estimate for r in catalog.near_duplicate_articles_approx(spark, sf001).collect()}
    strong = [k for k, j in truth.items() if j >= 0.9]
    assert sum(k in got for k in strong) >= 0.95 * len(strong)
    for k, est in got.items():
        assert k[0] < k[1] and truth.get(k, 0) >= 0.6 and abs(est - truth[k]) <= 0.1


def test_bodies_with_little_in_common_are_not_compared(spark):
    # Made-up bodies: a tenth of each is a phrase that all share, one pair is nearly equal.
    shared = "".join(chr(0x4E00 + i) for i in range(40))
    bodies = [(i, shared + "".join(chr(0x5000 + 397 * i + j) for j in range(360))) for i in range(40)]
    bodies.append((99, bodies[7][1][:-5]))
    met = catalog.colliding_pairs(spark.createDataFrame(bodies, "id long, key string"), 20, 4).collect()
    assert (7, 99) in {(r.a, r.b) for r in met} and len(met) < 20


def test_exact_duplicates_group_members(spark, sf001):
    groups = catalog.exact_duplicate_articles(spark, sf001).collect()
    for g in groups:
        assert g.members == sorted(g.members) and g.canonical_id == g.members[0] and g.n == len(g.members) >= 2


def test_distinct_readers_within_bounds(spark, sf001):
    items = behaviour.items(spark, sf001).select("article_id", "user_id").distinct().groupBy("article_id").count()
    exact = {r.article_id: r["count"] for r in items.collect()}
    got = {r.article_id: r.readers for r in behaviour.approx_distinct_readers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert all(got[k] == v for k, v in exact.items() if v < 20)
    assert max(errs) <= 0.15 and np.mean([e <= 0.05 for e in errs]) >= 0.95


def test_heavy_clicked_articles_exact(spark, sf001):
    clicks = Counter(r.article_id for r in behaviour.items(spark, sf001).where("clicked").collect())
    total = sum(clicks.values())
    got = {r.article_id: r.clicks for r in behaviour.approx_heavy_clicked_articles(spark, sf001).collect()}
    assert got == {k: v for k, v in clicks.items() if v >= 0.01 * total}


def test_dwell_quantiles_rank_error(spark, sf001):
    rows = clients.client_reads_rows(spark, sf001).where(F.col("secs").isNotNull())
    types = {}
    for r in clients.parsed(spark, sf001).select("device_id", "event_time", "device_type").collect():
        types[(r.device_id, r.event_time)] = r.device_type
    vals = defaultdict(list)
    for r in rows.collect():
        t = types.get((r.device_id, r.event_time))
        if t is not None:
            vals["".join(t).strip(" \t").lower()].append(r.secs)
    for r in clients.approx_dwell_quantiles(spark, sf001).collect():
        v = sorted(vals[r.device_type])
        n = len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in v
            lo, hi = v.index(x), n - 1 - v[::-1].index(x)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_range_partitions_are_disjoint(spark, sf001):
    rows = sorted(behaviour.range_partition_users(spark, sf001).collect(), key=lambda r: r.partition)
    assert len(rows) <= 8
    for a, b in zip(rows, rows[1:]):
        assert a.max_user < b.min_user
    n = behaviour.distinct_impressions(spark, sf001).count()
    assert sum(r.rows for r in rows) == n


def test_dense_index_with_a_hot_key(spark):
    # Made-up rows where one key holds most of the data.
    data = [("hot", i) for i in range(3000)] + [(f"k{i % 7}", i) for i in range(500)]
    df = spark.createDataFrame(data, "k string, t int")
    got = dense_index(df, [F.col("t").asc()], by=["k"], name="seq", start=1, partitions=6).collect()
    by_key = defaultdict(list)
    for r in got:
        by_key[r.k].append((r.t, r.seq))
    for rows in by_key.values():
        rows.sort()
        assert [s for _, s in rows] == list(range(1, len(rows) + 1))


def test_profile_counts(spark, sf001):
    arts = spark.read.parquet(f"{sf001}/articles.parquet")
    prof = {r.column: r for r in catalog.profile_articles(spark, sf001).collect()}
    assert list(prof) == arts.columns
    assert prof["article_id"].type == "bigint" and prof["article_id"].blank is None
    assert prof["content"].non_null == arts.where(F.col("content").isNotNull()).count()


def test_articles_json_parses_back(spark, sf001):
    import json

    arts = {r.article_id: r.asDict() for r in spark.read.parquet(f"{sf001}/articles.parquet").collect()}
    for r in catalog.articles_to_json(spark, sf001).collect():
        assert json.loads(r.json) == {k: v for k, v in arts[r.article_id].items() if v is not None}


def test_sessions_with_a_hot_reader(spark):
    import datetime as dt

    from newsframe.operators.indexing import sessionize

    # Made-up readers: one very active reader, gaps of exactly 30 minutes and of a bit more.
    base = dt.datetime(2020, 9, 1)
    rows = [("hot", i, base + dt.timedelta(minutes=10 * i + (40 if i >= 500 else 0))) for i in range(1000)]
    rows += [("b", 2000, base), ("b", 2001, base + dt.timedelta(minutes=30)),
             ("b", 2002, base + dt.timedelta(minutes=60, microseconds=1))]
    df = spark.createDataFrame(rows, "u string, id long, t timestamp")
    got = {(r.u, r.id): r.session for r in sessionize(df, "u", "t", "id", 30 * 60 * 1_000_000, partitions=5).collect()}
    assert {got[("hot", i)] for i in range(500)} == {1} and {got[("hot", i)] for i in range(500, 1000)} == {2}
    assert (got[("b", 2000)], got[("b", 2001)], got[("b", 2002)]) == (1, 1, 2)
