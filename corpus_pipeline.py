"""From raw documents to a training order: the stages of corpus preparation.

Each stage takes all that the one before kept, as rows of ``documents`` (doc_id, text, lang,
source, n_chars), and is written as Parquet before the next one starts, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.contamination import find_test_items
from newsframe.llm.language import NO_LANGUAGE, fit_language_filters, identify_languages
from newsframe.llm.mixing import mix_sources
from newsframe.llm.near_duplicates import one_of_each_class
from newsframe.llm.secret_scan import find_secrets, redact_secrets
from newsframe.session import fresh_dir
from newsframe.sources.tables import read_table

#: A longer text in which no known language reaches this share is in none of them.
LEAST_SHARE, JUDGED_FROM_CHARS = 0.2, 20


def in_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters or in no known language; fill in a missing ``lang``."""
    labelled = identify_languages(docs, fit_language_filters(docs))
    known = (F.col("lang_pred") != NO_LANGUAGE) & ((F.col("score") >= LEAST_SHARE) | (F.length("text") < JUDGED_FROM_CHARS))
    return labelled.where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_class(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return find_test_items(docs, read_table(spark, tables, "benchmark")).where(F.size("test_items") == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay."""
    clean = redact_secrets(find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def in_training_order(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document in a sequence that mixes the sources to their weights."""
    return mix_sources(docs)


STAGES = [
    ("language identification", in_known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_test_items),
    ("secret scan", without_secrets),
    ("source mixing", in_training_order),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training order."""
    out = fresh_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
