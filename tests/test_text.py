"""Segmentation, hot words, counts and term weights against worked examples and brute force."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from newsframe.operators.segment import TEXTS_IN_PIECE, in_pieces, segment_udf
from newsframe.plans import news
from tests.tables import news_tables

JAVA_WS = set("\t\n\x0b\f\r\x1c\x1d\x1e\x1f     　") | {chr(c) for c in range(0x2000, 0x200B) if c != 0x2007}
HAN = regex.compile(r"\p{Han}")
WORDCH = regex.compile(r"[\p{L}\p{Nd}]")


def brute_tokens(text, lexicon):
    """Independent longest-match scan: try every lexicon word at every position."""
    if text is None:
        return []
    t = "".join(ch for ch in text if ch not in JAVA_WS).lower()
    by_first = {}
    for w in lexicon:
        by_first.setdefault(w[0], []).append(w)
    out, i = [], 0
    while i < len(t):
        best = max((w for w in by_first.get(t[i], []) if t.startswith(w, i)), key=len, default=None)
        if best:
            out.append(best)
            i += len(best)
        elif HAN.match(t[i]):
            out.append(t[i])
            i += 1
        elif WORDCH.match(t[i]):
            j = i
            while j < len(t) and WORDCH.match(t[j]) and not HAN.match(t[j]):
                j += 1
            out.append(t[i:j])
            i = j
        else:
            out.append(t[i])
            i += 1
    return out


def clean_list(words):
    out = set()
    for w in words:
        if w is None:
            continue
        s = w
        while s and s[0] in JAVA_WS:
            s = s[1:]
        while s and s[-1] in JAVA_WS:
            s = s[:-1]
        if s:
            out.add(s.lower())
    return out


def test_longest_lexicon_match(spark):
    d = news_tables(spark, [(1, "2020-07-01", "t", "数据库分析好", "数据分析")], ["数据", "数据库", "分析"], [])
    rows = {(r.field): list(r.tokens) for r in news.segment_news(spark, d).collect()}
    assert rows["headline"] == ["数据库", "分析", "好"]
    assert rows["content"] == ["数据", "分析"]


def test_null_empty_and_blank_fields(spark):
    # Made-up rows with null, empty and whitespace-only text.
    d = news_tables(spark, [(1, None, None, None, ""), (2, None, None, "  ", "　\t\n")], ["数据"], ["的"])
    for r in news.segment_news(spark, d).collect():
        assert list(r.tokens) == [] and list(r.kept) == []


def test_segmentation_matches_brute_force(spark, sf0001):
    lex = clean_list(r.word for r in spark.read.parquet(f"{sf0001}/lexicon.parquet").collect())
    stop = clean_list(r.word for r in spark.read.parquet(f"{sf0001}/stopwords.parquet").collect())
    arts = {r.article_id: r for r in spark.read.parquet(f"{sf0001}/articles.parquet").collect()}
    got = news.segment_news(spark, sf0001).collect()
    assert len(got) == 2 * len(arts)
    for r in got:
        want = brute_tokens(getattr(arts[r.article_id], r.field), lex)
        assert list(r.tokens) == want
        assert list(r.kept) == [t for t in want if t not in stop and WORDCH.search(t)]


def test_hot_words_worked_example(spark):
    # Headline tokens a a b x, body tokens a b b c, as Han characters.
    d = news_tables(spark, [(1, "2020-07-01", "t", "甲甲乙戊", "甲乙乙丙")], [], [])
    got = {r.word: r.score for r in news.hot_words(spark, d).collect()}
    assert got == pytest.approx({"甲": 125.0, "乙": 100.0})


def test_hot_words_matches_python_scoring(spark, sf001):
    seg = news.segment_news(spark, sf001).collect()
    content_ok = {
        r.article_id
        for r in spark.read.parquet(f"{sf001}/articles.parquet").where(news.has_content()).select("article_id").collect()
    }
    h, c = Counter(), Counter()
    for r in seg:
        if r.article_id in content_ok:
            (h if r.field == "headline" else c).update(r.kept)
    H, C = sum(h.values()), sum(c.values())
    scores = {w: 200 * h[w] / H + 100 * c[w] / C for w in h if c[w] > 0}
    want = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    got = [(r.word, r.score) for r in news.hot_words(spark, sf001).orderBy(F.desc("score"), "word").collect()]
    assert [w for w, _ in got] == [w for w, _ in want]
    assert [s for _, s in got] == pytest.approx([s for _, s in want])


def test_tf_idf_worked_example(spark):
    d = news_tables(
        spark, [(1, None, None, None, "甲乙"), (2, None, None, None, "甲"), (3, None, None, None, "丙")], [], []
    )
    got = {(r.article_id, r.term): r.tf_idf for r in news.tf_idf_unhashed(spark, d).collect()}
    assert got[(1, "甲")] == pytest.approx(math.log(4 / 3))
    assert got[(1, "乙")] == pytest.approx(math.log(2))
    rare = {(r.article_id, r.term): r.tf_idf for r in news.tf_idf_min_df(spark, d).collect()}
    assert rare[(1, "乙")] == 0.0 and rare[(1, "甲")] == pytest.approx(math.log(4 / 3))


def test_counts_and_buckets_agree(spark, sf001):
    kept = Counter()
    for r in news.segment_news(spark, sf001).where("field = 'content'").collect():
        kept[r.article_id] += len(r.kept)
    per_art = Counter()
    for r in news.hashed_term_counts(spark, sf001).collect():
        assert 0 <= r.bucket < 2000
        per_art[r.article_id] += r["count"]
    assert per_art == +kept
    words = Counter()
    for r in news.tf_idf_unhashed(spark, sf001).collect():
        words[r.term] += r["count"]
    assert {r.word: r["count"] for r in news.corpus_word_counts(spark, sf001).collect()} == dict(words)


def test_vocabulary_indexes_by_frequency(spark, sf001):
    rows = news.vocabulary_term_counts(spark, sf001).collect()
    total = Counter()
    index = {}
    for r in rows:
        total[r.term] += r["count"]
        index[r.term] = r.term_index
    order = sorted(total, key=lambda t: (-total[t], t))
    assert [index[t] for t in order] == list(range(len(order)))


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit written out in Python, as a signed integer."""
    c1, c2, h, n = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF, len(data)
    def rot(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = rot((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rot(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n - n % 4 :]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= rot((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_buckets_are_standard_murmur3(spark):
    terms = ["a", "ab", "abc", "abcd", "数据", "数据库", "分析好", "hello", "2020"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: r.bucket for r in news.term_buckets(df, 2000).collect()}
    assert got == {t: murmur3_32(t.encode("utf-8")) % 2000 for t in terms}


def test_hot_words_by_day_matches_python(spark, sf001):
    from collections import defaultdict

    from newsframe.functions.dates import parse_pub_day

    arts = spark.read.parquet(f"{sf001}/articles.parquet").select("article_id", parse_pub_day("pub_date").alias("d"))
    day = {r.article_id: r.d for r in arts.collect()}
    ok = {
        r.article_id
        for r in spark.read.parquet(f"{sf001}/articles.parquet").where(news.has_content()).select("article_id").collect()
    }
    h, c = defaultdict(Counter), defaultdict(Counter)
    for r in news.segment_news(spark, sf001).collect():
        if r.article_id in ok and day[r.article_id] is not None:
            (h if r.field == "headline" else c)[day[r.article_id]].update(r.kept)
    want = {}
    for d in set(h) | set(c):
        H, C = sum(h[d].values()), sum(c[d].values())
        scores = {w: 200 * h[d][w] / H + 100 * c[d][w] / C for w in h[d] if c[d][w] > 0}
        for rank, (w, s) in enumerate(sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10], start=1):
            want[(d, rank)] = (w, s)
    got = {(r.pub_day, r.rank): (r.word, r.score) for r in news.hot_words_by_day(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])


def test_top_terms_per_tag_matches_python(spark, sf001):
    from collections import defaultdict

    tags = {}
    for r in spark.read.parquet(f"{sf001}/articles.parquet").collect():
        t = (r.tag or "").strip(" \t　")
        if t:
            tags[r.article_id] = t
    weight = defaultdict(float)
    for r in news.tf_idf_unhashed(spark, sf001).collect():
        if r.article_id in tags:
            weight[(tags[r.article_id], r.term)] += r.tf_idf
    per_tag = defaultdict(list)
    for (t, term), w in weight.items():
        per_tag[t].append((term, w))
    want = {}
    for t, items in per_tag.items():
        for rank, (term, w) in enumerate(sorted(items, key=lambda kv: (-kv[1], kv[0]))[:10], start=1):
            want[(t, rank)] = term
    got = {(r.tag, r.rank): r.term for r in news.top_terms_per_tag(spark, sf001).collect()}
    assert got == want


def test_words_of_a_batch_are_not_held_as_strings(spark):
    # 500,000 words in one batch, which take about 40 MB as Python strings.
    texts = pa.array(["甲乙丙丁戊" * 200] * 500)
    scan = segment_udf(spark, ["甲乙丙丁戊己"]).func
    tracemalloc.start()
    words = scan(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words) == 500 and words[499].as_py() == list("甲乙丙丁戊" * 200)
    assert peak < 10_000_000


def test_words_are_handed_back_in_pieces(spark):
    segment = in_pieces(segment_udf(spark, ["新闻"]))
    texts = pa.array(["看新闻", None] * TEXTS_IN_PIECE)
    pieces = list(segment.func(iter([texts, texts.slice(0, 0), texts.slice(1)])))
    assert max(map(len, pieces)) == TEXTS_IN_PIECE
    assert pa.chunked_array(pieces).to_pylist() == [["看", "新闻"], []] * TEXTS_IN_PIECE + ([["看", "新闻"], []] * TEXTS_IN_PIECE)[1:]
    assert not segment.deterministic
