"""Jobs over spaced multilingual text (``documents``): word tokens, lemmas and clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.functions.text import word_tokens
from newsframe.session import cut_lineage
from newsframe.sources.tables import read_table

# Irregular English forms and their lemmas.
ENGLISH_IRREGULAR = {
    "am": "be", "is": "be", "are": "be", "was": "be", "were": "be", "been": "be", "being": "be",
    "has": "have", "had": "have", "having": "have", "does": "do", "did": "do", "done": "do",
    "went": "go", "gone": "go", "made": "make", "said": "say", "took": "take", "taken": "take",
    "men": "man", "women": "woman", "children": "child", "people": "person", "mice": "mouse",
    "better": "good", "best": "good", "worse": "bad", "worst": "bad",
}
# English words that only look like an inflected form of another word.
ENGLISH_UNINFLECTED = ["customs", "evening", "goods", "news", "sometimes", "wedding"]


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased runs of letters and digits of every document, in order."""
    docs = read_table(spark, tables, "documents")
    return docs.select("doc_id", word_tokens(F.col("text")).alias("tokens"))


def lemma_candidates(token: Column) -> Column:
    """The words that an English token may be an inflected form of, likeliest first."""

    def cut(n: int, ending: str = "") -> Column:
        return F.concat(F.substring(token, F.lit(1), F.length(token) - n), F.lit(ending))

    def verb(n: int) -> Column:
        stem = cut(n)
        doubled = F.substring(stem, -1, 1) == F.substring(stem, -2, 1)
        return F.array(cut(n, "e"), stem, F.when(doubled, cut(n + 1)))

    found = (
        F.when(token.rlike("(ss|us|is)$"), F.array().cast("array<string>"))
        .when(token.endswith("ies") | token.endswith("ied"), F.array(cut(3, "y"), cut(1)))
        .when(token.endswith("es"), F.array(cut(1), cut(2)))
        .when(token.endswith("s"), F.array(cut(1)))
        .when(token.rlike("[aeiouy].*[^e]ed$"), verb(2))
        .when(token.rlike("[aeiouy].*ing$"), verb(3))
    )
    return F.filter(found, lambda word: F.length(word) >= 3)


def english_lemmas(tokens: DataFrame) -> DataFrame:
    """``token`` and ``lemma`` of the inflected forms among ``tokens``.

    A regular form counts as inflected only if its lemma occurs among the tokens too, so
    ``making`` needs ``make`` and ``string`` stays.
    """
    words = tokens.select("token").distinct()
    regular = words.where(~F.col("token").isin([*ENGLISH_IRREGULAR, *ENGLISH_UNINFLECTED]))
    candidates = regular.select("token", F.posexplode(lemma_candidates(F.col("token"))).alias("rank", "lemma"))
    found = candidates.join(words.select(F.col("token").alias("lemma")), "lemma", "left_semi")
    irregular = tokens.sparkSession.createDataFrame(list(ENGLISH_IRREGULAR.items()), "token string, lemma string")
    return found.groupBy("token").agg(F.min_by("lemma", "rank").alias("lemma")).union(irregular)


def with_lemmas(tokens: DataFrame, lemmas: DataFrame | None = None) -> DataFrame:
    """Add ``lemma`` to rows with a ``token``, from ``lemmas`` (token, lemma) or the tokens themselves."""
    known = english_lemmas(tokens) if lemmas is None else lemmas.groupBy("token").agg(F.min("lemma").alias("lemma"))
    return tokens.join(known, "token", "left").withColumn("lemma", F.coalesce("lemma", "token"))


def lemmatize_documents(spark: SparkSession, tables: str, lang: str = "en", lemmas: DataFrame | None = None) -> DataFrame:
    """Tokens of the documents in one language replaced by their lemmas, counted per document."""
    docs = read_table(spark, tables, "documents").where(F.col("lang") == lang)
    tokens = docs.select("doc_id", F.explode(word_tokens(F.col("text"))).alias("token"))
    counts = cut_lineage(tokens.groupBy("doc_id", "token").count())
    return with_lemmas(counts, lemmas).groupBy("doc_id", "lemma").agg(F.sum("count").alias("count"))


def english_news_clusters(spark: SparkSession, tables: str, k: int = 3, features: int = 2000, seed: int = 1) -> DataFrame:
    """English documents clustered by k-means on TF-IDF of their lemmas, without stop words.

    Rows that share a ``doc_id`` are one document; those without any word take part.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import HashingTF, IDF, StopWordsRemover

    docs = read_table(spark, tables, "documents").where(F.col("lang") == "en")
    tokens = docs.select("doc_id", F.explode_outer(word_tokens(F.col("text"))).alias("token"))
    meaningful = ~F.col("token").isin(StopWordsRemover.loadDefaultStopWords("english"))
    counts = cut_lineage(tokens.select("doc_id", F.when(meaningful, F.col("token")).alias("token")).groupBy("doc_id", "token").count())
    repeated = F.when(F.col("lemma").isNotNull(), F.array_repeat("lemma", F.col("count").cast("int")))
    lemmas = cut_lineage(with_lemmas(counts).groupBy("doc_id").agg(F.flatten(F.collect_list(repeated)).alias("words")))
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
            KMeans(k=k, seed=seed, featuresCol="tfidf", predictionCol="cluster"),
        ]
    )
    return pipe.fit(lemmas).transform(lemmas).select("doc_id", F.col("cluster").cast("int"))


# Reference SQL (DuckDB): lower-cased runs of letters, marks and digits per document.
TOKENS_SQL = """
SELECT doc_id, coalesce(regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{Nd}]+'), []) AS tokens FROM documents
"""
