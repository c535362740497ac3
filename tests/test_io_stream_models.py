"""Sinks and sources, the database upsert, stream restarts and the fitted models."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsframe.plans import behaviour, clients, topics, trend
from newsframe.sources.files import read_csv_multiline, read_text_lines, write_csv, write_delimited
from newsframe.streaming import ingest


def _tmp():
    return tempfile.mkdtemp(prefix="nf-io-", dir="/tmp")


def test_csv_round_trip_keeps_every_string(spark):
    vals = ["a\nb", "x\r\ny", "c\rd", 'q"uote', "com,ma", "\ttab", "　full", "  edge  ", "", None, '""', "\\", "#x"]
    df = spark.createDataFrame(list(enumerate(vals)), "id bigint, v string")
    out = _tmp() + "/csv"
    write_csv(df, out)
    back = {int(r.id): r.v for r in read_csv_multiline(spark, out, "id string, v string").collect()}
    assert back == dict(enumerate(vals))


def test_text_lines_split_at_every_line_end(spark):
    out = _tmp() + "/txt"
    spark.createDataFrame([("a\nb\r\nc\rd",), ("",), ("e",)], "value string").coalesce(1).write.text(out)
    got = sorted(r.line for r in read_text_lines(spark, out).collect())
    assert got == sorted(["a", "b", "c", "d", "", "e"])


def test_tsv_round_trip_keeps_nan_and_null(spark, sf0001):
    src = spark.read.parquet(f"{sf0001}/trend_train.parquet")
    out = _tmp() + "/tsv"
    write_delimited(src, out)
    back = trend.read_training_lines(spark, out)

    def norm(rows):
        return sorted(tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in rows)

    assert norm(back.collect()) == norm(src.collect())


def test_json_round_trip_restores_types(spark, sf001):
    from newsframe.sources.files import write_json_lines

    rows = clients.parsed(spark, sf001).select(*clients.PARSED_COLUMNS)
    out = _tmp() + "/json"
    write_json_lines(rows, out)
    back = clients.json_roundtrip(spark, out)
    assert back.schema == clients.PARSED_SCHEMA or [f.dataType for f in back.schema] == [f.dataType for f in clients.PARSED_SCHEMA]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_impression_stream_resumes_without_loss_or_duplicates(spark, sf0001):
    src = _tmp()
    log = behaviour.read_log(spark, sf0001)
    a, b = log.randomSplit([1.0, 1.0], seed=5)
    folder = os.path.join(src, "impressions.parquet")
    a.coalesce(2).write.parquet(folder)
    out, ck = _tmp() + "/out", _tmp() + "/ck"
    ingest.stream_impressions_ingest(spark, src, out, ck, files_per_batch=1)
    # Replay part of the first half and deliver the second half, then restart the job.
    a.limit(20).unionByName(b).coalesce(2).write.mode("append").parquet(folder)
    got = ingest.stream_impressions_ingest(spark, src, out, ck, files_per_batch=1)
    want = log.dropDuplicates(["impression_id"])
    assert got.count() == want.count() == got.select("impression_id").distinct().count()


def test_client_stream_resumes_and_quarantines(spark, sf0001):
    src = _tmp()
    lines = spark.read.parquet(f"{sf0001}/client_logs.parquet")
    a, b = lines.randomSplit([1.0, 1.0], seed=5)
    folder = os.path.join(src, "client_logs.parquet")
    a.coalesce(1).write.parquet(folder)
    out, ck = _tmp() + "/out", _tmp() + "/ck"
    ingest.stream_client_logs_ingest(spark, src, out, ck)
    b.unionByName(a.limit(10)).coalesce(1).write.mode("append").parquet(folder)
    got = ingest.stream_client_logs_ingest(spark, src, out, ck)
    want = clients.parsed(spark, sf0001).select(*clients.PARSED_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == clients.keyed_lines(lines).where(~F.col("valid")).count()


def test_hourly_clicks_stream_equals_batch_definition(spark, sf001):
    got = ingest.stream_article_clicks_hourly(spark, sf001)
    from tests.compare import assert_same

    assert_same(got, behaviour.STREAM_HOURLY_CLICKS_SQL, sf001)


def test_trend_fit_recovers_planted_relation(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 50, size=(300, 6)).astype(float)
    beta = np.array([0.5, -1.0, 2.0, 0.0, 1.5, 3.0])
    y = x @ beta + 7.0
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], trend.TRAIN_SCHEMA)
    coef, icpt = trend.fit_coefficients(df, reg=0.0, mix=0.0, max_iter=200)
    assert coef == pytest.approx(list(beta), abs=1e-6) and icpt == pytest.approx(7.0, abs=1e-6)
    dup_coef, dup_icpt = trend.fit_coefficients(df.unionByName(df), reg=0.0, mix=0.0, max_iter=200)
    assert dup_coef == pytest.approx(coef, abs=1e-6) and dup_icpt == pytest.approx(icpt, abs=1e-6)


def test_forecast_predictions_follow_coefficients(spark, sf001):
    scoring = spark.read.parquet(f"{sf001}/trend_scoring.parquet")
    train = spark.read.parquet(f"{sf001}/trend_train.parquet")
    coef, icpt = trend.fit_coefficients(train)
    report = trend.forecast_report(train, scoring, spark.read.parquet(f"{sf001}/articles.parquet"))
    for r in report.collect():
        assert 1 <= len(r.predicted_scores) and len(r.real_scores) == 5
        base = icpt + sum(b * x for b, x in zip(coef[:5], r.real_scores))
        for p in r.predicted_scores:
            horizon = (p - base) / coef[5] if coef[5] else None
            assert horizon is None or 1 - 1e-6 <= horizon <= 5 + 1e-6


def test_topic_model_laws_and_reload(spark, sf0001):
    root = _tmp() + "/models"
    trained = {r.article_id: r for r in topics.topic_model_training(spark, sf0001, root).collect()}
    scored = {r.article_id: r for r in topics.topic_model_scoring(spark, sf0001, root).collect()}
    assert trained.keys() == scored.keys()
    by_tokens = {}
    for k, r in scored.items():
        assert len(r.vector) == 100 and r.cluster in (0, 1, 2)
        assert np.allclose(r.vector, trained[k].vector, rtol=1e-6, atol=1e-9) and r.cluster == trained[k].cluster
        prev = by_tokens.setdefault(tuple(r.kept), r)
        assert np.allclose(prev.vector, r.vector) and prev.cluster == r.cluster
    vecs = np.array([r.vector for r in scored.values()])
    labels = np.array([r.cluster for r in scored.values()])
    centres = {c: vecs[labels == c].mean(axis=0) for c in set(labels)}
    for v, c in zip(vecs, labels):
        d = {k: np.linalg.norm(v - m) for k, m in centres.items()}
        assert d[c] <= min(d.values()) * (1 + 1e-6) + 1e-12


def test_scoring_fails_without_a_model(spark, sf0001):
    with pytest.raises(FileNotFoundError):
        topics.topic_model_scoring(spark, sf0001, _tmp() + "/none")


def test_hot_news_segments_once_when_it_fits_the_model(spark, sf0001, monkeypatch):
    calls, segment = [], topics.training_articles
    monkeypatch.setattr(topics, "training_articles", lambda *a: calls.append(a) or segment(*a))
    assert topics.hot_news(spark, sf0001, _tmp() + "/models", report_dir=_tmp() + "/report").count() > 0
    assert len(calls) == 1


def test_hot_news_laws(spark, sf0001):
    root = _tmp() + "/models"
    topics.fit_topic_model(spark, sf0001, root)
    scored = {r.article_id: r for r in topics.topic_model_scoring(spark, sf0001, root).collect()}
    news_rows = {r.article_id: r.score for r in topics.hot_news(spark, sf0001, root, report_dir=_tmp() + "/report").collect()}
    assert news_rows.keys() == scored.keys()
    flat = [k for k, r in scored.items() if len(set(r.vector)) == 1]
    assert all(news_rows[k] == pytest.approx(0.15) for k in flat)
    others = [news_rows[k] for k in scored if k not in flat]
    assert sum(others) == pytest.approx(len(others), rel=1e-6)
    by_tokens = {}
    for k, r in scored.items():
        assert news_rows[k] == pytest.approx(by_tokens.setdefault(tuple(r.kept), news_rows[k]))


def test_model_tokens_equal_segmentation(spark, sf0001):
    from newsframe.plans import news

    root = _tmp() + "/models"
    topics.fit_topic_model(spark, sf0001, root)
    seg = {r.article_id: (list(r.tokens), list(r.kept)) for r in news.segment_news(spark, sf0001).where("field = 'content'").collect()}
    rows = topics.topic_model_scoring(spark, sf0001, root).collect()
    assert rows
    for r in rows:
        assert (list(r.tokens), list(r.kept)) == seg[r.article_id]


def test_series_number_text(spark):
    df = spark.createDataFrame([(20.0,), (3.5,), (1e20,), (0.0,), (-2.0,), (None,)], "x double")
    got = [r[0] for r in df.select(trend.number_text(F.col("x"))).collect()]
    assert got == ["20.0", "3.5", "100000000000000000000.0", "0.0", "-2.0", "null"]
