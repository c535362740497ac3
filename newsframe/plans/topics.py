"""The topic model: stop-word removal, word vectors and k-means, fitted, saved and reused.

Segmentation runs before the model (it is a UDF with a broadcast lexicon); the saved
``PipelineModel`` holds everything after it: stop-word removal, a filter of tokens without
letters or digits, ``Word2Vec`` (document vector = mean of its tokens' word vectors, with
unknown tokens counted in the divisor) and ``KMeans``. Each fit is saved to a new version
folder under the model root; scoring loads the newest version and never refits.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.functions.text import WORD_CHAR
from newsframe.operators.spearman import graph_step_scores
from newsframe.plans.behaviour import items
from newsframe.plans.news import articles, has_content, segmenter, tf_idf_unhashed
from newsframe.session import cut_lineage, fresh_dir, run_id, work_dir
from newsframe.sources.files import write_json_lines

VECTOR_SIZE = 100
CLUSTERS = 3
SEED = 42


def model_root(spark: SparkSession, root: str | None = None) -> str:
    return (root or f"{work_dir(spark)}/topic_model").rstrip("/")


def training_articles(spark: SparkSession, tables: str):
    """Articles with a non-empty body and their segmented body tokens."""
    seg = segmenter(spark, tables)
    a = articles(spark, tables).where(has_content())
    return a.select("article_id", "headline", seg.tokens(F.col("content")).alias("tokens")), seg


def topic_pipeline(stop_words: list[str], partitions: int, vector_size: int = VECTOR_SIZE, k: int = CLUSTERS):
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import SQLTransformer, StopWordsRemover, Word2Vec

    return Pipeline(
        stages=[
            StopWordsRemover(inputCol="tokens", outputCol="_no_stop", stopWords=stop_words, caseSensitive=True),
            SQLTransformer(
                # Backslashes are doubled: SQL string literals consume one level of escaping.
                statement="SELECT *, filter(_no_stop, t -> t RLIKE '"
                + WORD_CHAR.replace("\\", "\\\\")
                + "') AS kept FROM __THIS__"
            ),
            Word2Vec(
                inputCol="kept", outputCol="w2v", vectorSize=vector_size, minCount=0, seed=SEED,
                numPartitions=partitions,
            ),
            KMeans(k=k, seed=SEED, maxIter=100, tol=1e-9, featuresCol="w2v", predictionCol="cluster"),
        ]
    )


def fit_topic_model(spark: SparkSession, tables: str, root: str | None = None):
    """Fit on every article with a body and save to a new version folder; returns (model, path)."""
    train, seg = training_articles(spark, tables)
    train = cut_lineage(train)
    parts = max(1, spark.sparkContext.defaultParallelism)
    model = topic_pipeline(seg.stop_words, parts).fit(train)
    path = f"{tables_root(spark, tables, root)}/{run_id()}"
    model.write().overwrite().save(path)
    return model, path, train


def tables_root(spark: SparkSession, tables: str, root: str | None = None) -> str:
    """Where models fitted on the tables of one folder are saved, apart from those of others."""
    return f"{model_root(spark, root)}/{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:16]}"


def latest_model_path(spark: SparkSession, tables: str, root: str | None = None) -> str:
    """Newest version fitted on ``tables``; an error when there is none."""
    r = tables_root(spark, tables, root)
    try:
        files = spark.read.text(f"{r}/*/metadata").select(F.input_file_name().alias("f")).distinct().collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no saved topic model under {r}") from exc
    versions = sorted({row.f.split("/metadata")[0] for row in files})
    if not versions:
        raise FileNotFoundError(f"no saved topic model under {r}")
    return versions[-1]


def load_topic_model(spark: SparkSession, tables: str, root: str | None = None):
    from pyspark.ml import PipelineModel

    return PipelineModel.load(latest_model_path(spark, tables, root))


def _scored(model, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    out = model.transform(df)
    return out.withColumn("vector", vector_to_array("w2v")).withColumn("cluster", F.col("cluster").cast("int"))


def topic_model_training(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Fit and save the topic model; return each training article's vector and cluster."""
    model, _, train = fit_topic_model(spark, tables, root)
    return _scored(model, train).select("article_id", "cluster", "vector")


def topic_model_scoring(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Score articles with the saved model: tokens, kept tokens, vector and cluster."""
    model = load_topic_model(spark, tables, root)
    df, _ = training_articles(spark, tables)
    return _scored(model, df).select("article_id", "tokens", "kept", "vector", "cluster")


def topic_report(spark: SparkSession, tables: str, root: str | None = None, terms: int = 10) -> DataFrame:
    """Size, clicks, characteristic words and most typical article of each topic of the saved model."""
    scored = cut_lineage(topic_model_scoring(spark, tables, root).select("article_id", "cluster", "vector"))
    clicks = items(spark, tables).where("clicked").groupBy("article_id").agg(F.count(F.lit(1)).alias("clicks"))
    sizes = scored.join(clicks, "article_id", "left").groupBy("cluster").agg(F.count(F.lit(1)).alias("articles"), F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"))

    weights = tf_idf_unhashed(spark, tables).join(scored.select("article_id", "cluster"), "article_id").groupBy("cluster", "term").agg(F.sum("tf_idf").alias("weight"))
    heaviest = Window.partitionBy("cluster").orderBy(F.desc("weight"), "term")
    words = weights.withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= terms)
    words = words.groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "term"))), lambda w: w["term"]).alias("words"))

    # One mean vector per cluster joins back to its articles.
    means = scored.select("cluster", F.posexplode("vector").alias("at", "x")).groupBy("cluster", "at").agg(F.avg("x").alias("x"))
    centres = means.groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda e: e["x"]).alias("centre"))
    distance = F.aggregate(F.zip_with("vector", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    lead = scored.join(F.broadcast(centres), "cluster").groupBy("cluster").agg(F.min(F.struct(distance.alias("distance"), "article_id")).alias("lead"))
    lead = lead.select("cluster", F.col("lead.article_id").alias("lead_id"))
    named = articles(spark, tables).select(F.col("article_id").alias("lead_id"), F.col("headline").alias("lead_headline")).join(F.broadcast(lead), "lead_id")
    report = sizes.join(words, "cluster", "left").join(named, "cluster")
    return report.select("cluster", "articles", "clicks", F.coalesce("words", F.array().cast("array<string>")).alias("words"), "lead_id", "lead_headline")


def reader_topic_affinity(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Each reader's clicks on articles with a body, and the share of them in each topic of the saved model."""
    topic = topic_model_scoring(spark, tables, root).select("article_id", "cluster")
    # A reader's clicks on one article are one row before they meet its topic.
    clicks = items(spark, tables).where("clicked").groupBy("user_id", "article_id").agg(F.count("*").alias("n"))
    parts = [F.sum(F.when(F.col("cluster") == c, F.col("n")).otherwise(0)) / F.sum("n") for c in range(CLUSTERS)]
    return clicks.join(topic, "article_id").groupBy("user_id").agg(F.sum("n").alias("clicks"), F.array(*parts).alias("shares"))


def embed_documents(spark: SparkSession, tables: str, vector_size: int = VECTOR_SIZE) -> DataFrame:
    """Word vectors learned from article bodies, averaged per article."""
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    seg = segmenter(spark, tables)
    a = articles(spark, tables).where(has_content())
    kept = cut_lineage(a.select("article_id", seg.kept(seg.tokens(F.col("content"))).alias("kept")))
    parts = max(1, spark.sparkContext.defaultParallelism)
    w2v = Word2Vec(inputCol="kept", outputCol="w2v", vectorSize=vector_size, minCount=0, seed=SEED, numPartitions=parts)
    model = w2v.fit(kept)
    return model.transform(kept).select("article_id", vector_to_array("w2v").alias("vector"))


def hot_news(
    spark: SparkSession, tables: str, root: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Articles ranked by one propagation step over Spearman correlations of their vectors.

    Vectors come from the newest topic model saved for these tables (a model is fitted and
    saved first when none exists). Every article is written to the report: each run adds a
    folder of JSON lines below ``report_dir``, written by all tasks at once.
    """
    try:
        model = load_topic_model(spark, tables, root)
        df, _ = training_articles(spark, tables)
    except FileNotFoundError:
        # The fit has stored the segmented articles already.
        _, _, df = fit_topic_model(spark, tables, root)
        model = load_topic_model(spark, tables, root)
    vecs = cut_lineage(_scored(model, df).select("article_id", "headline", "vector"))
    scores = graph_step_scores(vecs, "article_id", "vector")
    result = cut_lineage(vecs.select("article_id", "headline").join(scores, "article_id"))
    write_json_lines(result, f"{report_dir}/{run_id()}" if report_dir else fresh_dir(spark, "hot_news_report"))
    return result
