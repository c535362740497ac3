"""File sources and sinks: CSV, text lines, delimited text, JSON lines and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV options under which every string survives a write and a read unchanged: fields are
# always quoted, quotes are doubled, edge spaces are kept, and a null (written as the
# unquoted marker \N, as database dumps do) stays apart from an empty string.
CSV_EXACT = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, overwriting ``path``.

    A text that equals the null marker, or that with more backslashes, gets one more.
    """
    texts = {f.name: F.regexp_replace(f.name, r"^(\\+N)$", r"\\$1") for f in df.schema if f.dataType == StringType()}
    df = df.withColumns(texts)
    df.write.mode("overwrite").options(**CSV_EXACT).csv(path)


def read_csv_multiline(spark: SparkSession, path: str, schema: StructType | str | None = None, exact: bool = False) -> DataFrame:
    """CSV with a header and quoted multi-line fields; every column a string unless ``schema``.

    ``exact`` takes off the backslash that :func:`write_csv` adds to texts like the null marker.
    """
    opts = {k: v for k, v in CSV_EXACT.items() if k not in ("quoteAll", "lineSep", "emptyValue")}
    reader = spark.read.options(**opts, multiLine="true", emptyValue="")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if exact:
        df = df.withColumns({f.name: F.regexp_replace(f.name, r"^\\(\\+N)$", "$1") for f in df.schema if f.dataType == StringType()})
    return df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``line`` per line of every file under ``path`` (LF, CR and CRLF all end a line)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t") -> DataFrame:
    """Headerless delimited text with declared columns; no quoting, so every byte is data."""
    return (
        spark.read.schema(schema)
        .options(sep=sep, header="false", quote="", escape="", nanValue="NaN", nullValue="", mode="PERMISSIVE")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Headerless delimited text; doubles in round-trip form, NaN as ``NaN``, null as empty."""
    df.write.mode("overwrite").options(sep=sep, header="false", quote="", escape="", nullValue="").csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines, overwriting ``path``; null fields are omitted."""
    df.write.mode("overwrite").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines with a declared or an inferred schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; a missing column comes back as null."""
    have = set(df.columns)
    cols = [
        (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def append_json_report(df: DataFrame, path: str, order: list[Column]) -> None:
    """Append one line to the report folder: the rows of a bounded result as a JSON array.

    The rows are sorted ascending by the value expressions ``order`` (negate a number for
    descending) inside one aggregate, so the line does not depend on
    partitioning; use this for top-k sized results only.
    """
    cols = df.columns
    keyed = df.select(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)]).alias("_k"), F.struct(*cols).alias("_r"))
    line = keyed.agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_r"))), lambda e: e["_r"])).alias("value")
    )
    line.coalesce(1).write.mode("append").text(path)


def write_json_by_key(df: DataFrame, key: str, path: str) -> None:
    """JSON lines with the rows of each ``key`` together in one file; the number of files doesn't follow that of keys."""
    df.repartition(key).sortWithinPartitions(key).write.mode("overwrite").json(path)
