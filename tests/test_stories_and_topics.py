"""Stories, topic reports and the accuracy of the forecast against plain Python and their laws."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from newsframe.plans import behaviour, news, topics, trend


def test_topic_report_follows_from_the_saved_model(spark, sf001, tmp_path):
    root = str(tmp_path)
    topics.fit_topic_model(spark, sf001, root)
    scored = topics.topic_model_scoring(spark, sf001, root).select("article_id", "cluster", "vector").collect()
    got = {r.cluster: r for r in topics.topic_report(spark, sf001, root).collect()}
    clicks = {r.article_id: r["count"] for r in behaviour.items(spark, sf001).where("clicked").groupBy("article_id").count().collect()}
    weights = defaultdict(lambda: defaultdict(float))
    cluster = {r.article_id: r.cluster for r in scored}
    for r in news.tf_idf_unhashed(spark, sf001).collect():
        weights[cluster[r.article_id]][r.term] += r.tf_idf
    for c in set(cluster.values()):
        own = [r for r in scored if r.cluster == c]
        assert (got[c].articles, got[c].clicks) == (len(own), sum(clicks.get(r.article_id, 0) for r in own))
        vectors = np.array([r.vector for r in own])
        distance = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)
        assert math.isclose(distance[[r.article_id for r in own].index(got[c].lead_id)], distance.min(), rel_tol=1e-9, abs_tol=1e-15)
        best = sorted(weights[c].values(), reverse=True)[:10]
        assert [weights[c][w] for w in got[c].words] == pytest.approx(best)
    assert len(got) == len(set(cluster.values())) <= 3


def _lines(spark, rows):
    return spark.createDataFrame([tuple(map(float, r)) for r in rows], ", ".join(f"{c} double" for c in ["article_id", *trend.TRAIN_COLUMNS]))


def test_forecast_of_a_constant_score(spark):
    lines = [(i, i, 2 * i, 3, i % 4, 5, 1 + i % 2, 7 if i % 5 else i) for i in range(60)]
    got = {r.daydiff: r for r in trend.forecast_accuracy(_lines(spark, lines), F.col("article_id") % 5 == 0).collect()}
    for horizon in (1.0, 2.0):
        scores = [r[7] for r in lines if r[0] % 5 == 0 and r[6] == horizon]
        error = lambda x, scores=scores: math.sqrt(sum((s - x) ** 2 for s in scores) / len(scores))
        assert (got[horizon].lines, got[horizon].mean_score) == (len(scores), sum(scores) / len(scores))
        assert got[horizon].naive_rmse == pytest.approx(error(5)) and got[horizon].model_rmse == pytest.approx(error(7), abs=1e-6)


def test_forecast_accuracy_needs_lines_on_both_sides(spark):
    lines = _lines(spark, [(1, 1, 1, 1, 1, 1, 1, 1)])
    assert trend.forecast_accuracy(lines, F.lit(True)).collect() == [] == trend.forecast_accuracy(lines, F.lit(False)).collect()


def test_one_forecast_report_for_each_article(spark, tmp_path):
    scoring = [(i, *(str(d + s) for d in range(5)), str(h)) for i in ("1", "2") for s in (0, 9) for h in (2, 1)]
    articles = spark.createDataFrame([(1, "first"), (2, None)], "article_id bigint, headline string")
    train = spark.createDataFrame([tuple(float(i * j % 7) for j in range(1, 8)) for i in range(40)], trend.TRAIN_SCHEMA)
    text = spark.createDataFrame(scoring, "id string, day1 string, day2 string, day3 string, day4 string, day5 string, daydiff string")
    rows = trend.forecast_report(train, text, articles, str(tmp_path / "report")).collect()
    reports = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "report")).collect()]
    assert len(rows) == 4 and sorted(r["article_id"] for r in reports) == [1, 2]
    for report in reports:
        expected = sorted((r.real_scores, r.predicted_scores) for r in rows if r.article_id == report["article_id"])
        assert [(s["real_scores"], s["predicted_scores"]) for s in report["series"]] == expected
