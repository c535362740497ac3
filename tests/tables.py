"""Small table folders built by tests, in the layout the jobs read."""

from __future__ import annotations

import os
import tempfile

ARTICLE_COLS = "article_id bigint, pub_date string, tag string, headline string, content string"


def write_tables(spark, tables: dict[str, tuple[list, str]]) -> str:
    """Write each ``name: (rows, schema)`` as ``<dir>/<name>.parquet`` and return the folder."""
    d = tempfile.mkdtemp(prefix="nf-tables-", dir="/tmp")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def news_tables(spark, articles: list, lexicon: list[str], stopwords: list[str]) -> str:
    return write_tables(
        spark,
        {
            "articles": (articles, ARTICLE_COLS),
            "lexicon": ([(w, None, None) for w in lexicon], "word string, freq int, pos string"),
            "stopwords": ([(w,) for w in stopwords], "word string"),
        },
    )
