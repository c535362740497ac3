"""Structured Streaming jobs over the behaviour log and the client log.

Each job reads a table folder as a file stream with a declared schema, keeps its state
and progress in a checkpoint folder, and writes through the file sink, which commits each
micro-batch exactly once. Running a job again with the same checkpoint and output folders
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from newsframe.plans.behaviour import LOG_SCHEMA, item_array
from newsframe.plans.clients import keyed_lines, parsed_columns
from newsframe.session import fresh_dir

LINE_SCHEMA = StructType([StructField("line", StringType(), False)])


def table_stream(spark: SparkSession, tables: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A table read as a stream: every Parquet file ``<name>.parquet*`` of the folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{tables.rstrip('/')}/{name}.parque[t]*")


def _run(query_builder, out: str, checkpoint: str, mode: str = "append"):
    q = (
        query_builder.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def ingest_impressions(stream: DataFrame, out: str, checkpoint: str) -> None:
    """De-duplicate the log stream by ``impression_id`` and append each impression once.

    The set of seen ids lives in the state store, partitioned by id across the cluster.
    """
    _run(stream.dropDuplicates(["impression_id"]), out, checkpoint)


def stream_impressions_ingest(
    spark: SparkSession, tables: str, out: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the behaviour log into a table of distinct impressions; resumable."""
    base = fresh_dir(spark, "stream_impressions") if out is None or checkpoint is None else None
    out = out or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    ingest_impressions(table_stream(spark, tables, "impressions", LOG_SCHEMA, files_per_batch), out, checkpoint)
    return spark.read.parquet(out)


def hourly_clicks(stream: DataFrame, allowed_lateness_hours: int = 6) -> DataFrame:
    """Clicked items per UTC hour and article, by event time, late arrivals dropped.

    An item counts only when its impression arrived at most ``allowed_lateness_hours``
    after the end of its hour. The watermark trails the newest impression time by one
    more hour than that, so no row that may still count is dropped, and a window is
    written once, when the watermark passes it.
    """
    delay = f"{allowed_lateness_hours + 1} hours"
    s = stream.withWatermark("imp_time", delay).dropDuplicates(["impression_id", "imp_time"])
    w = F.window("imp_time", "1 hour")
    it = s.select(w.alias("w"), "received_at", F.inline(item_array(F.col("impressions"))))
    on_time = it.where(
        F.col("clicked") & (F.col("received_at") <= F.col("w.end") + F.expr(f"INTERVAL {allowed_lateness_hours} HOURS"))
    )
    return on_time.groupBy("w", "article_id").agg(F.count(F.lit(1)).alias("clicks")).select(
        F.col("w.start").alias("window_start"), "article_id", "clicks"
    )


def stream_article_clicks_hourly(
    spark: SparkSession, tables: str, out: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly clicks per article from the streamed log; windows are appended once, when final.

    When the input is bounded and fully read, the windows the watermark has not yet
    closed are final too: they are computed by the same definition over the whole input
    and added to the result (not to the stream's output table).
    """
    base = fresh_dir(spark, "stream_hourly_clicks") if out is None or checkpoint is None else None
    out = out or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    q = _run(hourly_clicks(table_stream(spark, tables, "impressions", LOG_SCHEMA, files_per_batch)), out, checkpoint)
    written = spark.read.parquet(out)
    tail = spark.read.schema(LOG_SCHEMA).parquet(f"{tables.rstrip('/')}/impressions.parquet")
    mark = _last_watermark(q)
    if mark is not None:
        # Only windows ending after the watermark are still open; read just their rows.
        tail = tail.where(F.col("imp_time") >= F.lit(mark).cast("timestamp") - F.expr("INTERVAL 1 HOUR"))
    rest = hourly_clicks(tail).where(
        F.lit(True) if mark is None else F.col("window_start") + F.expr("INTERVAL 1 HOUR") > F.lit(mark).cast("timestamp")
    )
    rest = rest.join(written.select("window_start", "article_id"), ["window_start", "article_id"], "left_anti")
    return written.unionByName(rest)


def _last_watermark(q) -> str | None:
    """The event-time watermark after the query's last batch, or None before any batch."""
    progress = q.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    return None if mark in (None, "1970-01-01T00:00:00.000Z") else mark


def client_lines(stream: DataFrame) -> DataFrame:
    """Distinct lines of a client-log stream, split and parsed; the set of seen lines is state."""
    return keyed_lines(stream.dropDuplicates(["line"]))


def stream_client_logs_ingest(
    spark: SparkSession, tables: str, out: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream client lines into a parsed table and a quarantine of raw unparsable lines."""
    base = fresh_dir(spark, "stream_client_logs") if out is None or checkpoint is None else None
    out = out or f"{base}/tables"
    checkpoint = checkpoint or f"{base}/checkpoint"
    src = table_stream(spark, tables, "client_logs", LINE_SCHEMA, files_per_batch)
    # Two sinks, each with its own checkpoint, so each commits exactly once.
    _run(client_lines(src).where("valid").select("line_key", *parsed_columns()), f"{out}/parsed", f"{checkpoint}/parsed")
    _run(client_lines(src).where(~F.col("valid")).select("line"), f"{out}/quarantine", f"{checkpoint}/quarantine")
    return spark.read.parquet(f"{out}/parsed")
