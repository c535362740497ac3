"""The news text jobs: segmentation, hot words, word counts and term weights.

All of them start from ``articles`` with the user ``lexicon`` and ``stopwords`` of the
same folder. Headline and body are cut into words by the lexicon segmenter, stop words
and punctuation are removed, and the rest is explode / group / join work that Catalyst
plans with partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.functions.dates import parse_pub_day
from newsframe.functions.text import trim_whitespace
from newsframe.operators.indexing import dense_index
from newsframe.operators.layout import spread
from newsframe.operators.segment import Segmenter
from newsframe.session import cut_lineage, fresh_dir
from newsframe.sources.files import append_json_report
from newsframe.sources.tables import read_table

FIELDS = ("headline", "content")


def segmenter(spark: SparkSession, tables: str, with_stopwords: bool = True) -> Segmenter:
    lex = read_table(spark, tables, "lexicon")
    stop = read_table(spark, tables, "stopwords") if with_stopwords else None
    return Segmenter(lex, stop)


def articles(spark: SparkSession, tables: str) -> DataFrame:
    """The article rows, by column name, spread over the cluster for text work."""
    return spread(read_table(spark, tables, "articles").select("article_id", "pub_date", "tag", "headline", "content"))


def has_content(c="content"):
    """Null and empty bodies are dropped; whitespace-only bodies stay."""
    return F.col(c).isNotNull() & (F.length(c) > 0)


def tokenised(df: DataFrame, seg: Segmenter, fields=FIELDS) -> DataFrame:
    """Add ``<field>_tokens`` and ``<field>_kept`` for each text field."""
    out = df
    for f in fields:
        out = out.withColumn(f"{f}_tokens", seg.tokens(F.col(f)))
        out = out.withColumn(f"{f}_kept", seg.kept(F.col(f"{f}_tokens")))
    return out


def segment_news(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each article's headline and body, before and after stop-word removal.

    One row per article and field; a null or empty field gives two empty arrays.
    """
    seg = segmenter(spark, tables)
    t = tokenised(articles(spark, tables), seg)
    per_field = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("field"), F.col(f"{f}_tokens").alias("tokens"), F.col(f"{f}_kept").alias("kept"))
                for f in FIELDS
            ]
        )
    )
    return t.select("article_id", per_field.alias("s")).select("article_id", "s.field", "s.tokens", "s.kept")


def content_terms(spark: SparkSession, tables: str) -> DataFrame:
    """``(article_id, term)`` for every kept body token, repeats kept."""
    seg = segmenter(spark, tables)
    t = articles(spark, tables).select("article_id", seg.kept(seg.tokens(F.col("content"))).alias("kept"))
    return t.select("article_id", F.explode("kept").alias("term"))


def word_scores(words: DataFrame, by: list[str]) -> DataFrame:
    """Hot-word scores from ``(by..., field, word)`` occurrences.

    ``score = 200 * h / H + 100 * c / C`` where h, c count the word in headlines and bodies
    and H, C count all kept headline and body words within the same ``by`` group; words
    missing from either field get no score.
    """
    # Counts feed both the totals and the scores; store them once so segmentation runs once.
    counts = cut_lineage(
        words.groupBy(*by, "word").agg(
            F.count_if(F.col("field") == "headline").alias("h"), F.count_if(F.col("field") == "content").alias("c")
        )
    )
    if by:
        totals = counts.groupBy(*by).agg(F.sum("h").alias("_h_total"), F.sum("c").alias("_c_total"))
        counts = counts.join(totals, by)
    else:
        totals = counts.agg(F.sum("h").alias("_h_total"), F.sum("c").alias("_c_total"))
        counts = counts.select(
            "*", totals.select("_h_total").scalar().alias("_h_total"), totals.select("_c_total").scalar().alias("_c_total")
        )
    return counts.where((F.col("h") > 0) & (F.col("c") > 0)).select(
        *by,
        "word",
        (F.lit(200.0) * F.col("h") / F.col("_h_total") + F.lit(100.0) * F.col("c") / F.col("_c_total")).alias("score"),
    )


def kept_words(df: DataFrame, seg: Segmenter, keep: list[str]) -> DataFrame:
    """``(keep..., field, word)`` for every kept token of headline and body."""
    t = tokenised(df, seg)
    both = F.explode(
        F.array(
            F.struct(F.lit("headline").alias("field"), F.col("headline_kept").alias("w")),
            F.struct(F.lit("content").alias("field"), F.col("content_kept").alias("w")),
        )
    )
    return (
        t.select(*keep, both.alias("f"))
        .select(*keep, "f.field", F.explode("f.w").alias("word"))
    )


def hot_words_of(news: DataFrame, seg: Segmenter, k: int = 50) -> DataFrame:
    """The ``k`` best ``(word, score)`` of a news DataFrame, ties by word."""
    scores = word_scores(kept_words(news.where(has_content()), seg, []), [])
    return scores.orderBy(F.desc("score"), F.asc("word")).limit(k)


def hot_words(spark: SparkSession, tables: str, k: int = 50, report_dir: str | None = None) -> DataFrame:
    """The ``k`` hot words of all news, also appended as one JSON-array line to a report folder."""
    seg = segmenter(spark, tables)
    top = cut_lineage(hot_words_of(articles(spark, tables), seg, k))
    append_json_report(top, report_dir or fresh_dir(spark, "hot_words_report"), [-F.col("score"), F.col("word")])
    return top


def hot_words_by_day(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` hot words of each publication day, scored within the day."""
    seg = segmenter(spark, tables)
    news = articles(spark, tables).withColumn("pub_day", parse_pub_day("pub_date"))
    news = news.where(F.col("pub_day").isNotNull() & has_content())
    scores = word_scores(kept_words(news, seg, ["pub_day"]), ["pub_day"])
    w = Window.partitionBy("pub_day").orderBy(F.desc("score"), F.asc("word"))
    # A rank filter lets Spark keep only k rows per day on the map side before the shuffle.
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("pub_day", F.col("rank").cast("int"), "word", "score")
    )


def hot_words_by_tag(spark: SparkSession, tables: str, k: int = 50) -> DataFrame:
    """The ``k`` hot words of each trimmed, non-empty category, scored within the category.

    Scores that agree in nine decimals count as equal and are ordered by word.
    """
    news = articles(spark, tables).withColumn("tag", trim_whitespace("tag")).where((F.col("tag") != "") & has_content())
    scores = word_scores(kept_words(news, segmenter(spark, tables), ["tag"]), ["tag"])
    w = Window.partitionBy("tag").orderBy(F.round("score", 9).desc(), "word")
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("tag", F.col("rank").cast("int"), "word", "score")


def corpus_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every kept body word over all articles, highest first."""
    terms = content_terms(spark, tables)
    return terms.groupBy(F.col("term").alias("word")).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc("word")
    )


def term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(article_id, term, count)``: occurrences of each kept body term per article."""
    return content_terms(spark, tables).groupBy("article_id", "term").agg(F.count(F.lit(1)).alias("count"))


def with_idf(counts: DataFrame, term: str, n_docs, min_df: int = 0) -> DataFrame:
    """Add ``tf_idf = count * ln((N + 1) / (df + 1))``, zero when ``df < min_df``."""
    df_t = counts.groupBy(term).agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((n_docs + F.lit(1.0)) / (F.col("_df") + F.lit(1.0)))
    weight = F.col("count") * idf
    if min_df:
        weight = F.when(F.col("_df") < min_df, F.lit(0.0)).otherwise(weight)
    return counts.join(df_t, term).withColumn("tf_idf", weight).drop("_df")


def n_articles(spark: SparkSession, tables: str):
    return read_table(spark, tables, "articles").agg(F.count(F.lit(1)).cast("double")).scalar()


def tf_idf_unhashed(spark: SparkSession, tables: str, min_df: int = 0) -> DataFrame:
    """TF-IDF of every term in every article body; terms are words, not hash buckets."""
    counts = cut_lineage(term_counts(spark, tables))
    out = with_idf(counts, "term", n_articles(spark, tables), min_df)
    return out.select("article_id", "term", "count", "tf_idf")


def tf_idf_min_df(spark: SparkSession, tables: str) -> DataFrame:
    """TF-IDF where terms found in fewer than two articles weigh zero."""
    return tf_idf_unhashed(spark, tables, min_df=2)


def term_buckets(terms: DataFrame, buckets: int) -> DataFrame:
    """``(term, bucket)`` for distinct terms: standard 32-bit MurmurHash3 (x86, seed 42) of
    the UTF-8 bytes, modulo ``buckets`` and non-negative, as ``HashingTF`` computes it.

    Each distinct term is hashed once; occurrences then join to it.
    """
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    one = terms.select("term").distinct().withColumn("_t", F.array("term"))
    hashed = HashingTF(inputCol="_t", outputCol="_v", numFeatures=buckets).transform(one)
    return hashed.select("term", (F.array_position(vector_to_array("_v"), 1.0) - 1).cast("int").alias("bucket"))


def hashed_term_counts(spark: SparkSession, tables: str, buckets: int = 2000) -> DataFrame:
    """Body term counts per article in hashed buckets (the hashing ``HashingTF`` uses)."""
    counts = cut_lineage(term_counts(spark, tables))
    with_bucket = counts.join(term_buckets(counts, buckets), "term")
    return with_bucket.groupBy("article_id", "bucket").agg(F.sum("count").alias("count"))


def hashed_tf_idf(spark: SparkSession, tables: str, buckets: int = 2000) -> DataFrame:
    """TF-IDF over hashed buckets; a bucket's document frequency counts articles using it."""
    counts = cut_lineage(hashed_term_counts(spark, tables, buckets))
    return with_idf(counts, "bucket", n_articles(spark, tables)).select("article_id", "bucket", "tf_idf")


def vocabulary_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Vocabulary indexed by corpus frequency, and each article's term counts by index."""
    counts = cut_lineage(term_counts(spark, tables))
    totals = counts.groupBy("term").agg(F.sum("count").alias("_total"))
    vocab = dense_index(totals, [F.desc("_total"), F.asc("term")], name="term_index")
    return counts.join(vocab.select("term", F.col("term_index").cast("int")), "term").select(
        "article_id", "term_index", "term", "count"
    )


def top_terms_per_tag(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` terms of highest summed TF-IDF weight in each trimmed, non-empty category."""
    weights = tf_idf_unhashed(spark, tables)
    tags = read_table(spark, tables, "articles").select("article_id", trim_whitespace("tag").alias("tag"))
    tags = tags.where(F.col("tag").isNotNull() & (F.length("tag") > 0))
    summed = weights.join(tags, "article_id").groupBy("tag", "term").agg(F.sum("tf_idf").alias("weight"))
    w = Window.partitionBy("tag").orderBy(F.desc("weight"), F.asc("term"))
    return (
        summed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("tag", F.col("rank").cast("int"), "term", "weight")
    )
