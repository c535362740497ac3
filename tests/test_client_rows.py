"""Client-log array, map and envelope jobs against a direct Python parse of the lines."""

from __future__ import annotations

import datetime as dt
import json

from newsframe.plans import behaviour, clients


def _parsed(spark, d):
    out = []
    for line in {r.line for r in spark.read.parquet(f"{d}/client_logs.parquet").collect()}:
        key, _, payload = line.partition("-")
        try:
            obj = json.loads(payload.strip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append(obj)
    return out


def _time(obj):
    return dt.datetime.fromtimestamp(obj["timestamp"], dt.timezone.utc).replace(tzinfo=None)


def test_reads_summary_matches_python(spark, sf001):
    objs = _parsed(spark, sf001)
    p = 100000001
    want = sorted(
        (
            o.get("device_id"),
            len(o.get("reads") or []),
            (o.get("reads") or [{}])[0].get("article_id") if o.get("reads") else None,
            o["reads"][-1].get("article_id") if o.get("reads") else None,
            p in [r.get("article_id") for r in o.get("reads") or []],
            [[r.get("article_id") for r in (o.get("reads") or [])[i : i + 2]] for i in range(0, len(o.get("reads") or []), 2)],
        )
        for o in objs
    )
    got = sorted(
        (r.device_id, r.n_reads, r.first_article, r.last_article, r.has_p, [list(x) for x in r.pairs])
        for r in clients.reads_summary(spark, sf001, article=p).collect()
    )
    assert got == want


def test_field_map_and_envelope(spark, sf001):
    objs = _parsed(spark, sf001)
    want = sorted(
        ((o.get("device_id"), o.get("device_type"), o.get("ip"), o.get("cn"), (o.get("ab") or {}).get("exp")) for o in objs),
        key=str,
    )
    rows = clients.client_field_map(spark, sf001).collect()
    got = sorted(((r.device_id, r.fields["device_type"], r.fields["ip"], r.fields["cn"], r.exp) for r in rows), key=str)
    assert got == want and all(set(r.fields) == {"device_type", "ip", "cn", "ab_exp"} for r in rows)
    env = sorted(
        (
            tuple(sorted(json.loads(json.loads(json.loads(r.envelope)["basic"])["device"]).items()))
            for r in clients.client_log_envelope(spark, sf001).collect()
        ),
        key=str,
    )
    assert env == sorted(
        (tuple(sorted({k: o.get(k) for k in ("device_id", "device_type") if o.get(k) is not None}.items())) for o in objs),
        key=str,
    )


def test_user_daily_article_sets(spark, sf001):
    want = {}
    for r in behaviour.items(spark, sf001).collect():
        day = r.imp_time.astimezone(dt.timezone.utc).date()
        want.setdefault((r.user_id, day), set()).add((r.article_id, r.clicked))
    got = {(r.user_id, r.day): [tuple(x) for x in r["items"]] for r in behaviour.user_daily_article_set(spark, sf001).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_objects_that_repeat_a_key_are_kept(spark, tmp_path):
    # Made-up lines: with repeated keys, and with payloads that are no JSON object.
    good = ['1-{"device_id":1,"device_id":2,"ab":{"exp":"x","bucket":3}}', '2-{"device_id":5,"ab":{"exp":"x","exp":"y"},"reads":[{"article_id":7,"secs":"no"}]}']
    bad = ["3-{'device_id':1}", '4-{"a":1,"a":2} x', '5-{"a":1,"a":2},{"a":1}', '6-{"a":1,"a":', "7-[1]", '8-{"a":NaN,"a":1}', "9-", "10"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    got = sorted((r.line_key, r.device_id, r.ab_exp, r.ab_bucket, r.n_reads) for r in clients.parse_lines(lines).collect())
    assert got == [("1", 2, "x", 3, 0), ("2", 5, "y", None, 1)]


def test_items_end_with_their_label(spark):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([("12-1\n 13-0 14-1",)], "impressions string").select(behaviour.item_array(F.col("impressions")).alias("items")).first()
    assert [(i.article_id, i.position) for i in row["items"]] == [(13, 1), (14, 2)]
