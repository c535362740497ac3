"""Sentence jobs: indexed sentences, word-overlap similarity and sentence importance.

Sentences are cut at full- and half-width end marks; each is segmented like the rest of
the news text. Similarity of two sentences of one article is the size of the multiset
intersection of their tokens over the sum of the logarithms of their lengths. Sentences are
brought together by article once; the overlaps of an article are then one product of its
sentence-by-word matrix, and its links stay in one row, so they are never shuffled or sorted.
Importance is ten rounds of weighted propagation on that graph, each article in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsframe.functions.text import strip_whitespace
from newsframe.operators.layout import shuffle_partitions
from newsframe.operators.rank import propagate
from newsframe.operators.segment import Segmenter, in_pieces
from newsframe.plans.news import articles, segmenter
from newsframe.session import cut_lineage

SENTENCE_END = "[。！？.!?]"
# Punctuation tokens that carry no meaning for sentence overlap.
OVERLAP_IGNORED = ["，", "“", "”", "：", "、"]
SUMMARY_SENTENCES = 3
# Columns of an article's sentence-by-word matrix that are multiplied at a time.
WORDS_AT_ONCE = 4096
LINKS = "src array<int>, dst array<int>, overlap array<int>, similarity array<double>"


def sentences_of(a: DataFrame, seg: Segmenter) -> DataFrame:
    """Indexed sentences of each ``content`` of ``a`` with their tokens; pieces without tokens are dropped.

    The scan emits a token for every character it meets, so a piece has no tokens exactly
    when nothing is left of it after whitespace deletion; those pieces are dropped in the
    JVM before numbering, and each remaining sentence is segmented on its own row.
    """
    pieces = F.transform(F.split(F.col("content"), SENTENCE_END), lambda x: strip_whitespace(x))
    kept = F.filter(pieces, lambda x: F.length(x) > 0)
    s = a.where(F.col("content").isNotNull()).select("article_id", F.posexplode(kept).alias("sentence_index", "sentence"))
    return s.select(
        "article_id", F.col("sentence_index").cast("int"), "sentence", seg.tokens(F.col("sentence")).alias("tokens")
    )


def split_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """Indexed sentences of every body with their tokens."""
    return sentences_of(articles(spark, tables), segmenter(spark, tables, with_stopwords=False))


def overlap_tokens(df: DataFrame) -> DataFrame:
    ignored = F.array(*[F.lit(x) for x in OVERLAP_IGNORED])
    return df.withColumn("tokens", F.filter("tokens", lambda t: ~F.array_contains(ignored, t)))


def _links_udf():
    """An Arrow UDF of articles' sentences, defined here so that it travels to the workers by value."""

    def between(index: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """``src``, ``dst``, ``overlap`` and ``similarity`` of the linked sentences of one article, ``src`` before ``dst``."""
        found, own = np.unique(index.astype(np.int64) << 32 | sizes, return_inverse=True)
        at, n = found >> 32, found & 0xFFFFFFFF
        owner = np.repeat(own, sizes)
        order = np.lexsort((words, owner))
        owner, words = owner[order], words[order]
        # A word's second time in a sentence counts as another word, and so on: what two sentences share is then a plain set.
        first = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(words, prepend=-1))
        time = np.arange(len(words)) - np.repeat(first, np.diff(first, append=len(words)))
        _, column, holders = np.unique(words * (len(words) + 1) + time, return_inverse=True, return_counts=True)
        shared = holders > 1
        column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
        overlap = np.zeros((len(at), len(at)), np.float32)
        for low in range(0, int(shared.sum()), WORDS_AT_ONCE):
            some = (column >= low) & (column < low + WORDS_AT_ONCE)
            held = np.zeros((len(at), min(WORDS_AT_ONCE, int(shared.sum()) - low)), np.float32)
            held[owner[some], column[some] - low] = 1
            overlap += held @ held.T
        i, j = np.nonzero(np.triu(overlap, 1))
        linked = (at[i] != at[j]) & (n[i] * n[j] > 1)
        i, j = i[linked], j[linked]
        return at[i], at[j], overlap[i, j], overlap[i, j] / (np.log(n[i]) + np.log(n[j]))

    @arrow_udf(LINKS)
    def links(articles: pa.Array) -> pa.Array:
        index, tokens = articles.flatten().flatten()
        index, sizes = index.to_numpy(), pc.list_value_length(tokens).to_numpy().astype(np.int64)
        words = tokens.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        rows = np.append(0, np.cumsum(pc.list_value_length(articles).to_numpy()))
        start = np.append(0, np.cumsum(sizes))[rows]
        found = [between(index[a:b], sizes[a:b], words[c:d]) for a, b, c, d in zip(rows[:-1], rows[1:], start[:-1], start[1:], strict=True)]
        ends = pa.array(np.append(0, np.cumsum([len(f[0]) for f in found])).astype(np.int32))
        kinds = {"src": np.int32, "dst": np.int32, "overlap": np.int32, "similarity": np.float64}
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(kind))) for x, kind in zip(zip(*found), kinds.values(), strict=True)]
        return pa.StructArray.from_arrays(lists, list(kinds))

    return in_pieces(links)


def linked_sentences(sentences: DataFrame) -> DataFrame:
    """``article_id`` and its ``links``: lists ``src``, ``dst``, ``overlap`` and ``similarity`` with each pair of sentences once."""
    s = overlap_tokens(sentences).where("article_id IS NOT NULL").select("article_id", "sentence_index", "tokens")
    # The only shuffle: all sentences of an article meet in one row.
    s = s.repartition(shuffle_partitions(s.sparkSession), "article_id")
    whole = s.groupBy("article_id").agg(F.collect_list(F.struct("sentence_index", "tokens")).alias("sentences"))
    return whole.select("article_id", _links_udf()("sentences").alias("links"))


def similarity_edges(sentences: DataFrame) -> DataFrame:
    """``(article_id, src, dst, overlap, similarity)`` for sentence pairs sharing a token."""
    pairs = linked_sentences(sentences).select("article_id", F.inline(F.arrays_zip("links.src", "links.dst", "links.overlap", "links.similarity")))
    both = F.array(*(F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in (("src", "dst"), ("dst", "src"))))
    return pairs.select("article_id", F.inline(both), "overlap", "similarity")


def sentence_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Word-overlap similarity of every two sentences of the same article that share a word."""
    return similarity_edges(split_sentences(spark, tables))


def importance(sents: DataFrame, iterations: int = 10) -> DataFrame:
    """Score of each stored sentence within its article after ``iterations`` propagation rounds."""
    edges = linked_sentences(sents).select("article_id", "links.src", "links.dst", F.col("links.similarity").alias("weight"))
    nodes = sents.select("article_id", "sentence_index")
    ranks = propagate(nodes, edges, ["article_id", "sentence_index"], iterations, within="article_id")
    return ranks.select("article_id", F.col("sentence_index").cast("int"), F.col("rank").alias("score"))


def sentence_rank(spark: SparkSession, tables: str, iterations: int = 10) -> DataFrame:
    """Importance of each sentence within its article after ``iterations`` propagation rounds."""
    return importance(cut_lineage(split_sentences(spark, tables).select("article_id", "sentence_index", "tokens")), iterations)


def summarise(a: DataFrame, seg: Segmenter, k: int = SUMMARY_SENTENCES) -> DataFrame:
    """``(article_id, sentence_indexes, sentences)``: the ``k`` most important sentences of each article of ``a``, in text order.

    Scores that agree in six decimals count as equal, and the earlier sentence is taken.
    Articles without a sentence have no row.
    """
    sents = cut_lineage(sentences_of(a, seg))
    order = Window.partitionBy("article_id").orderBy(F.round("score", 6).desc(), "sentence_index")
    best = importance(sents).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    taken = sents.join(best, ["article_id", "sentence_index"]).groupBy("article_id").agg(
        F.array_sort(F.collect_list(F.struct("sentence_index", "sentence"))).alias("taken")
    )
    return taken.select("article_id", F.col("taken.sentence_index").alias("sentence_indexes"), F.col("taken.sentence").alias("sentences"))


def sentence_summary(spark: SparkSession, tables: str) -> DataFrame:
    """A summary of every article: its three most important sentences in text order."""
    return summarise(articles(spark, tables), segmenter(spark, tables, with_stopwords=False))
