"""Click maps against a direct Python reading of the log."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from newsframe.plans import behaviour

ITEM = re.compile(r"[0-9]+-[01]")


def _log(spark, d):
    seen = {}
    for r in spark.read.parquet(f"{d}/impressions.parquet").collect():
        seen[r.impression_id] = r
    return seen


def _labels(text):
    out = {}
    for piece in re.split(" +", text.strip(" ")):
        if ITEM.fullmatch(piece):
            a, lab = piece.rsplit("-", 1)
            out[int(a)] = int(lab)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_click_maps_match_python(spark, sf):
    from tests.conftest import data_dir

    d = data_dir(sf)
    log = _log(spark, d)
    got = {r.impression_id: r for r in behaviour.impression_click_map(spark, d).collect()}
    assert got.keys() == log.keys()
    for k, r in log.items():
        want = _labels(r.impressions)
        assert dict(got[k].labels) == want
        assert got[k].n_keys == len(want)
        firsts = [p for p in re.split(" +", r.impressions.strip(" ")) if ITEM.fullmatch(p)]
        assert got[k].first_label == (want[int(firsts[0].rsplit("-", 1)[0])] if firsts else None)
    pos = {}
    for r in behaviour.explode_click_map(spark, d).collect():
        pos.setdefault(r.impression_id, []).append((r.pos, r.article_id, r.label))
    for k, entries in pos.items():
        want = _labels(log[k].impressions)
        assert sorted(entries) == [(i, a, want[a]) for i, a in enumerate(sorted(want))]
    assert pos.keys() == {k for k, r in log.items() if _labels(r.impressions)}
    for r in behaviour.click_map_json(spark, d).collect():
        assert {int(a): b for a, b in json.loads(r.json).items()} == _labels(log[r.impression_id].impressions)


def test_merged_maps_take_the_latest_impression(spark, sf001):
    log = _log(spark, sf001)
    want = {}
    for r in sorted(log.values(), key=lambda r: (r.imp_time, r.impression_id)):
        day = r.imp_time.astimezone(dt.timezone.utc).date()
        labels = _labels(r.impressions)
        if labels:
            want.setdefault((r.user_id, day), {}).update(labels)
    got = {(r.user_id, r.day): dict(r.labels) for r in behaviour.merge_user_click_maps(spark, sf001).collect()}
    assert got == want
