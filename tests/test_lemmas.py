"""Lemmas of English tokens and the clusters built on them."""

from __future__ import annotations

from newsframe.plans import documents
from tests.tables import write_tables

DOCS = "doc_id bigint, text string, lang string"


def test_lemmas_need_their_word_in_the_corpus(spark):
    text = "this news string is making running boxes studies used thing need run make box study use new the evening even walking"
    tables = write_tables(spark, {"documents": ([(1, text, "en"), (2, None, "en"), (3, "runs", "de")], DOCS)})
    got = {r.lemma: r["count"] for r in documents.lemmatize_documents(spark, tables).collect()}
    twice = dict.fromkeys(["make", "run", "box", "study", "use"], 2)
    once = dict.fromkeys(["this", "news", "string", "be", "thing", "need", "new", "the", "evening", "even", "walking"], 1)
    assert got == twice | once


def test_a_given_lemma_table_is_used(spark):
    tables = write_tables(spark, {"documents": ([(1, "mice run ran", "en")], DOCS)})
    lemmas = spark.createDataFrame([("ran", "run"), ("ran", "run")], "token string, lemma string")
    got = documents.lemmatize_documents(spark, tables, lemmas=lemmas).collect()
    assert {(r.lemma, r["count"]) for r in got} == {("mice", 1), ("run", 2)}


def test_clusters_part_topics_and_keep_documents_without_words(spark):
    sport, money = "the team scores goals and wins matches", "a bank lends money at high rates"
    rows = [(i, sport if i % 2 else money, "en") for i in range(10)] + [(10, None, "en"), (11, "this is the", "en")]
    tables = write_tables(spark, {"documents": (rows, DOCS)})
    got = {r.doc_id: r.cluster for r in documents.english_news_clusters(spark, tables).collect()}
    assert len(got) == 12
    assert len({got[i] for i in range(0, 10, 2)}) == len({got[i] for i in range(1, 10, 2)}) == 1
    assert got[0] != got[1] and got[10] == got[11]
