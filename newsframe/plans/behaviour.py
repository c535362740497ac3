"""Jobs over the reader behaviour log (``impressions``).

A log line is one feed impression: the reader, when it was shown, the reader's click
history and the shown items ``article_id-label``. Replayed lines are exact copies with the
same ``impression_id``; every job keeps one copy. Items are parsed inside the row with
array expressions, so a single shuffle (the de-duplication by ``impression_id``) precedes
all per-impression work; per-article and per-reader work then aggregates with map-side
partial aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from newsframe.functions.collections import array_to_columns, entries_to_map
from newsframe.functions.dates import utc_date, utc_hour
from newsframe.operators.indexing import dense_index, sessionize
from newsframe.operators.rank import propagate
from newsframe.session import cut_lineage, fresh_dir
from newsframe.sources.tables import table_path

LOG_SCHEMA = StructType(
    [
        StructField("impression_id", LongType(), False),
        StructField("user_id", StringType(), False),
        StructField("imp_time", TimestampType(), False),
        StructField("history", StringType(), True),
        StructField("impressions", StringType(), False),
        StructField("received_at", TimestampType(), False),
    ]
)

_ITEM = r"\A[0-9]+-[01]\z"


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    """The raw log with its declared schema, replayed lines included."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(tables, "impressions"))


def distinct_impressions(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """One row per ``impression_id`` with the ``columns`` named; replays are identical, so equal rows are one."""
    return read_log(spark, tables).select("impression_id", *columns).distinct()


def split_spaces(c: Column) -> Column:
    """Pieces of text between runs of spaces; empty text gives an empty array."""
    pieces = F.split(c, " +")
    return F.filter(pieces, lambda p: F.length(p) > 0)


def item_array(c: Column) -> Column:
    """Valid shown items of an impression text, in order, as structs.

    ``position`` is the index of the piece in the text, so invalid pieces still count.
    """
    pieces = F.split(F.trim(c), " +")
    entries = F.transform(
        pieces,
        lambda p, i: F.struct(
            i.cast("int").alias("position"),
            F.when(p.rlike(_ITEM), F.substring_index(p, "-", 1).try_cast("bigint")).alias("article_id"),
            (F.substring_index(p, "-", -1) == F.lit("1")).alias("clicked"),
        ),
    )
    return F.filter(entries, lambda e: e["article_id"].isNotNull())


def with_items(df: DataFrame) -> DataFrame:
    return df.withColumn("items", item_array(F.col("impressions")))


def parse_items(df: DataFrame) -> DataFrame:
    """One row per valid shown item of each impression row of ``df``."""
    return with_items(df).select(
        "impression_id", "user_id", "imp_time", F.inline("items")
    ).select("impression_id", "user_id", "imp_time", "position", "article_id", "clicked")


def items(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed items of the de-duplicated log, lazily (no table is written)."""
    return parse_items(distinct_impressions(spark, tables, "user_id", "imp_time", "impressions"))


def parse_impressions(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the log: write one typed row per shown item as a table and return that table."""
    out = out_dir or fresh_dir(spark, "impression_items")
    items(spark, tables).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def impressions_with_click_count(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed items and, in that same pass, count items and clicked items."""
    from pyspark.sql import Observation

    out = out_dir or fresh_dir(spark, "impression_items")
    obs = Observation("item_counts")
    observed = items(spark, tables).observe(
        obs, F.count(F.lit(1)).alias("items"), F.count_if(F.col("clicked")).alias("clicked")
    )
    observed.write.mode("overwrite").parquet(out)
    got = obs.get
    return spark.createDataFrame([(int(got["items"]), int(got["clicked"]))], "items bigint, clicked bigint")


def daily_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Shows and clicks of each article per UTC day."""
    return (
        items(spark, tables)
        .groupBy("article_id", utc_date("imp_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("shown"), F.count_if(F.col("clicked")).alias("clicks"))
    )


def article_click_rank_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Articles ranked within each day by clicks, with rank and dense rank.

    A day's articles are never ranked in one task: ranks follow from how many articles have
    each number of clicks, and those few rows join back.
    """
    clicks = cut_lineage(daily_clicks(spark, tables).select("day", "article_id", "clicks"))
    most_first = Window.partitionBy("day").orderBy(F.desc("clicks"))
    ranks = clicks.groupBy("day", "clicks").agg(F.count("*").alias("n")).select(
        "day", "clicks", (F.sum("n").over(most_first) - F.col("n") + 1).cast("int").alias("rank"), F.row_number().over(most_first).alias("dense_rank")
    )
    return clicks.join(ranks, ["day", "clicks"]).select("day", "article_id", "clicks", "rank", "dense_rank")


def top_clicked_articles(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` most clicked articles of the whole log, with their headlines."""
    clicks = items(spark, tables).where("clicked").groupBy("article_id").agg(F.count(F.lit(1)).alias("clicks"))
    top = clicks.orderBy(F.desc("clicks"), F.asc("article_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("clicks"), F.asc("article_id"))))
    heads = spark.read.parquet(table_path(tables, "articles")).select("article_id", "headline")
    # Both joins broadcast k rows at most; an outer join could only broadcast the headlines.
    named = heads.join(F.broadcast(ranked.select("article_id")), "article_id")
    return (
        ranked.join(F.broadcast(named), "article_id", "left")
        .select(F.col("rank").cast("int"), "article_id", "clicks", "headline")
    )


def user_impression_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """Number each reader's impressions from 1 by time, then impression id.

    Numbering is range-partitioned, so the crawler that holds a tenth of all lines is
    split over many tasks instead of landing in one.
    """
    imps = distinct_impressions(spark, tables, "user_id", "imp_time")
    seq = dense_index(imps, [F.col("imp_time").asc(), F.col("impression_id").asc()], by=["user_id"], name="seq", start=1)
    return seq.select("user_id", "impression_id", "imp_time", F.col("seq").cast("int"))


def daytime_impressions(spark: SparkSession, tables: str, before: int = 22) -> DataFrame:
    """Impressions shown before the hour ``before`` (UTC), with their hour."""
    imps = distinct_impressions(spark, tables, "user_id", "imp_time").select("impression_id", "user_id", utc_hour("imp_time").alias("hour"))
    return imps.where(F.col("hour") < before)


def click_map(c: Column) -> Column:
    """Map article id to click label of an item array; an article's last item wins.

    Keys are in ascending order, so the map iterates in key order.
    """
    entries = F.transform(
        c, lambda e: F.struct(e["article_id"].alias("key"), F.when(e["clicked"], 1).otherwise(0).alias("value"))
    )
    return entries_to_map(entries)


def impression_click_map(spark: SparkSession, tables: str) -> DataFrame:
    """Each impression's map of shown articles to click labels."""
    df = with_items(distinct_impressions(spark, tables, "user_id", "imp_time", "impressions")).withColumn("labels", click_map(F.col("items")))
    return df.select(
        "impression_id",
        "labels",
        F.size("labels").cast("int").alias("n_keys"),
        F.try_element_at("labels", F.get(F.col("items"), 0)["article_id"]).alias("first_label"),
    )


def click_map_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each impression's click map as JSON object text."""
    return impression_click_map(spark, tables).select("impression_id", F.to_json("labels").alias("json"))


def explode_click_map(spark: SparkSession, tables: str) -> DataFrame:
    """One row per click-map entry, with its position in ascending key order."""
    m = impression_click_map(spark, tables)
    return m.select("impression_id", F.posexplode("labels").alias("pos", "article_id", "label")).select(
        "impression_id", F.col("pos").cast("int"), "article_id", F.col("label").cast("int")
    )


def merge_user_click_maps(spark: SparkSession, tables: str) -> DataFrame:
    """Per reader and UTC day, the union of the day's click maps; later impressions win.

    Each (reader, day, article) takes the label of its latest listing, ordered by
    impression time, impression id and position, in one aggregation with partial
    aggregation before the shuffle; the map is built from those rows.
    """
    it = items(spark, tables).select(
        "user_id",
        utc_date("imp_time").alias("day"),
        F.col("article_id").alias("key"),
        F.struct("imp_time", "impression_id", "position").alias("_when"),
        F.when(F.col("clicked"), 1).otherwise(0).alias("value"),
    )
    latest = it.groupBy("user_id", "day", "key").agg(F.max_by("value", "_when").alias("value"))
    return latest.groupBy("user_id", "day").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("labels")
    )


def user_daily_article_set(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (article, clicked) pairs each reader saw per UTC day, sorted."""
    pairs = items(spark, tables).select(
        "user_id", utc_date("imp_time").alias("day"), "article_id", "clicked"
    ).distinct()
    return pairs.groupBy("user_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("article_id", "clicked"))).alias("items")
    )


def history_columns(spark: SparkSession, tables: str) -> DataFrame:
    """First three history entries of each impression as columns, with the history size."""
    imps = distinct_impressions(spark, tables, "history")
    ids = F.transform(split_spaces(F.col("history")), lambda p: p.try_cast("bigint"))
    spread_ids = array_to_columns(imps.select("impression_id", ids.alias("ids")), "ids", ["h0", "h1", "h2"])
    return spread_ids.select(
        "impression_id", "h0", "h1", "h2", F.when(F.col("ids").isNotNull(), F.size("ids")).cast("int").alias("n_history")
    )


def user_sessions(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """Reading sessions: runs of a reader's impressions at most ``gap_minutes`` apart.

    Sessions are found on a layout range-partitioned by (reader, time), so the crawler that
    holds a tenth of the log is split over many tasks; the final grouping is by
    (reader, session number), which spreads a busy reader's sessions over the cluster.
    """
    imps = with_items(distinct_impressions(spark, tables, "user_id", "imp_time", "impressions")).select(
        "user_id", "impression_id", "imp_time", F.size(F.filter("items", lambda e: e["clicked"])).alias("_clicks")
    )
    s = sessionize(imps, "user_id", "imp_time", "impression_id", gap_minutes * 60 * 1_000_000)
    g = s.groupBy("user_id", "session").agg(
        F.min("imp_time").alias("session_start"),
        F.max("imp_time").alias("_last"),
        F.count(F.lit(1)).alias("impressions"),
        F.sum("_clicks").cast("bigint").alias("clicks"),
    )
    return g.select(
        "user_id",
        "session_start",
        (F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        "impressions",
        "clicks",
    )


def transition_edges(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (every id in some history) and weighted edges between consecutive history ids."""
    imps = distinct_impressions(spark, tables, "history")
    ids = F.transform(split_spaces(F.col("history")), lambda p: p.try_cast("bigint"))
    h = imps.select(ids.alias("ids")).where(F.size("ids") > 0)
    nodes = h.select(F.explode("ids").alias("article_id")).where(F.col("article_id").isNotNull()).distinct()
    pairs = F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size("ids") - 1, F.lit(1))), lambda i: F.struct(
            F.get(F.col("ids"), i - 1).alias("a"), F.get(F.col("ids"), i).alias("b")
        )),
        lambda p: p["a"].isNotNull() & p["b"].isNotNull() & (p["a"] != p["b"]),
    )
    edges = (
        h.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("src_article_id"), F.col("p.b").alias("dst_article_id"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return nodes, edges


def article_transition_rank(spark: SparkSession, tables: str, iterations: int = 10) -> DataFrame:
    """Articles ranked by ten rounds of weighted propagation over click transitions."""
    nodes, edges = transition_edges(spark, tables)
    return propagate(nodes, edges, ["article_id"], iterations)


def link_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """One step's contributions with every rank 1: each source split evenly over its targets."""
    _, edges = transition_edges(spark, tables)
    w = edges.select(F.col("src_article_id").alias("src"), F.col("dst_article_id").alias("dst"))
    out_deg = w.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
    return w.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("_n")).alias("contribution"))


def article_partition_profile(spark: SparkSession, tables: str, n: int = 16) -> DataFrame:
    """Skew report: items laid out by ``article_id mod n``; rows and articles per partition."""
    # Counted per article first: one small row for each is laid out, not every item.
    counts = items(spark, tables).groupBy("article_id").agg(F.count(F.lit(1)).alias("rows"))
    laid = counts.repartitionById(n, F.pmod(F.col("article_id"), F.lit(n)).cast("int"))
    return laid.groupBy(F.spark_partition_id().alias("partition")).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("keys"))


def range_partition_users(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    """Impressions range-partitioned by reader into ``n`` partitions; one row per range."""
    # Counted per reader first, so a busy reader is one row of its range.
    counts = distinct_impressions(spark, tables, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.repartitionByRange(n, "user_id").groupBy(F.spark_partition_id().alias("partition")).agg(
        F.min("user_id").alias("min_user"), F.max("user_id").alias("max_user"), F.sum("rows").alias("rows")
    )


def compact_impressions(spark: SparkSession, tables: str, n: int = 8, out_dir: str | None = None) -> DataFrame:
    """Rewrite the raw log, replays kept, into exactly ``n`` files and return what was written."""
    out = out_dir or fresh_dir(spark, "impressions_compact")
    read_log(spark, tables).repartition(n).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def approx_distinct_readers(spark: SparkSession, tables: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct readers shown each article, from mergeable HLL sketches.

    The sketches aggregate partially on each task, so only one small sketch per article
    and task crosses the shuffle. Small counts are kept exactly by the sketch's list mode.
    """
    return items(spark, tables).groupBy("article_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("readers")
    )


def approx_heavy_clicked_articles(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Articles drawing at least ``share`` of all clicks.

    Counts are partial-aggregated per task and finished per article across the cluster,
    so no task holds more than its share of the article counts; the result is exact.
    """
    clicks = items(spark, tables).where("clicked").groupBy("article_id").agg(F.count(F.lit(1)).alias("clicks"))
    total = clicks.agg(F.sum("clicks")).scalar()
    return clicks.where(F.col("clicks") >= F.lit(share) * total)


def trend_series_from_impressions(spark: SparkSession, tables: str, last_day: str = "2020-09-30") -> DataFrame:
    """Forecast training lines from the log: clicks on an article's days 1-5 and day 5 + horizon."""
    it = items(spark, tables).select("article_id", utc_date("imp_time").alias("day"), "clicked")
    per_day = it.groupBy("article_id", "day").agg(F.count_if("clicked").alias("clicks"))
    first = per_day.groupBy("article_id").agg(F.min("day").alias("_first"))
    days = per_day.join(first, "article_id").select(
        "article_id", (F.datediff("day", "_first") + 1).alias("k"), "clicks", "_first"
    ).where(F.col("k") <= 10)
    series = days.groupBy("article_id", "_first").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "clicks"))).alias("_by_day")
    ).where(F.date_add("_first", 9) <= F.lit(last_day).cast("date"))
    rows = series.select("article_id", "_by_day", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("_h"))
    return rows.select(
        "article_id",
        *[_clicks_on_day(F.lit(d)).alias(f"day{d}") for d in range(1, 6)],
        F.col("_h").cast("double").alias("daydiff"),
        _clicks_on_day(F.col("_h") + 5).alias("score"),
    )


def _clicks_on_day(k: Column) -> Column:
    """Clicks on day ``k`` from the ``_by_day`` map; 0 for a day without clicks."""
    return F.coalesce(F.try_element_at("_by_day", k), F.lit(0)).cast("double")


def daily_click_batches(spark: SparkSession, tables: str) -> tuple[DataFrame, list]:
    """Clicked items per article and UTC day, stored by day, and the days in order."""
    counts = (
        items(spark, tables)
        .where("clicked")
        .groupBy("article_id", utc_date("imp_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    path = fresh_dir(spark, "daily_click_batches")
    counts.write.partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    days = sorted(r.day for r in stored.select("day").distinct().collect())
    return stored, days


def _database(spark: SparkSession, url: str | None, name: str) -> str:
    return url or f"jdbc:derby:{fresh_dir(spark, name)};create=true"


def article_counts_upsert(
    spark: SparkSession, tables: str, url: str | None = None, properties: dict | None = None, table: str = "ARTICLE_CLICKS"
) -> DataFrame:
    """Merge daily click counts into a keyed table, one batch per UTC day in day order.

    New articles are inserted with ``num = newnum = clicks``; known ones get ``newnum``
    replaced and keep ``num``. Without ``url`` an embedded database in the work folder is used.
    """
    from newsframe.sources.jdbc import jdbc_upsert

    db = _database(spark, url, "article_counts_db")
    stored, days = daily_click_batches(spark, tables)
    for day in days:
        batch = stored.where(F.col("day") == F.lit(day)).select(
            "article_id", F.col("clicks").alias("num"), F.col("clicks").alias("newnum")
        )
        jdbc_upsert(batch, db, table, ["article_id"], ["newnum"], properties)
    return spark.read.jdbc(db, table, properties=dict(properties or {})).select("article_id", "num", "newnum")


def article_counts_append(
    spark: SparkSession, tables: str, url: str | None = None, properties: dict | None = None, table: str = "ARTICLE_CLICKS_LOG"
) -> DataFrame:
    """Append daily click counts to a table with plain inserts, one batch per UTC day."""
    from newsframe.sources.jdbc import jdbc_append

    db = _database(spark, url, "article_counts_db")
    stored, days = daily_click_batches(spark, tables)
    for day in days:
        jdbc_append(stored.where(F.col("day") == F.lit(day)).select("article_id", "day", "clicks"), db, table, properties)
    return spark.read.jdbc(db, table, properties=dict(properties or {})).select("article_id", "day", "clicks")


# Reference SQL (DuckDB, tables as views named after them): the parsed items of the log.
ITEMS_SQL_CTE = """
WITH imp AS (SELECT DISTINCT * FROM impressions),
parts AS (SELECT impression_id, user_id, imp_time, received_at, history,
                 string_split_regex(trim(impressions), ' +') AS p FROM imp),
raw AS (SELECT impression_id, user_id, imp_time, received_at,
               unnest(range(len(p))) AS position, unnest(p) AS item FROM parts),
items AS (SELECT impression_id, user_id, imp_time, received_at, CAST(position AS INTEGER) AS position,
                 TRY_CAST(split_part(item, '-', 1) AS BIGINT) AS article_id,
                 split_part(item, '-', 2) = '1' AS clicked,
                 CAST(timezone('UTC', imp_time) AS DATE) AS day
          FROM raw
          WHERE regexp_full_match(item, '[0-9]+-[01]') AND TRY_CAST(split_part(item, '-', 1) AS BIGINT) IS NOT NULL)
"""

PARSED_ITEMS_SQL = ITEMS_SQL_CTE + """
SELECT impression_id, user_id, imp_time, position, article_id, clicked FROM items
"""

ITEM_AND_CLICK_COUNTS_SQL = ITEMS_SQL_CTE + """
SELECT count(*) AS items, count(*) FILTER (WHERE clicked) AS clicked FROM items
"""

DAILY_CLICKS_SQL = ITEMS_SQL_CTE + """
SELECT article_id, day, count(*) AS shown, count(*) FILTER (WHERE clicked) AS clicks
FROM items GROUP BY article_id, day
"""

CLICK_RANK_BY_DAY_SQL = ITEMS_SQL_CTE + """
, daily AS (SELECT article_id, day, count(*) FILTER (WHERE clicked) AS clicks FROM items GROUP BY article_id, day)
SELECT day, article_id, clicks,
       CAST(rank() OVER (PARTITION BY day ORDER BY clicks DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY day ORDER BY clicks DESC) AS INTEGER) AS dense_rank
FROM daily
"""

TOP_CLICKED_SQL = ITEMS_SQL_CTE + """
, c AS (SELECT article_id, count(*) AS clicks FROM items WHERE clicked GROUP BY article_id),
top AS (SELECT CAST(row_number() OVER (ORDER BY clicks DESC, article_id) AS INTEGER) AS rank, article_id, clicks FROM c)
SELECT top.rank, top.article_id, top.clicks, a.headline
FROM top LEFT JOIN articles a ON a.article_id = top.article_id WHERE top.rank <= 100
"""

IMPRESSION_SEQUENCE_SQL = """
SELECT user_id, impression_id, imp_time,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY imp_time, impression_id) AS INTEGER) AS seq
FROM (SELECT DISTINCT * FROM impressions)
"""

DAYTIME_IMPRESSIONS_SQL = """
SELECT impression_id, user_id, CAST(hour(timezone('UTC', imp_time)) AS INTEGER) AS hour
FROM (SELECT DISTINCT * FROM impressions) WHERE hour(timezone('UTC', imp_time)) < 22
"""

HISTORY_COLUMNS_SQL = """
WITH h AS (SELECT impression_id,
                  list_transform(list_filter(string_split_regex(history, ' +'), lambda x: x <> ''),
                                 lambda x: TRY_CAST(x AS BIGINT)) AS ids
           FROM (SELECT DISTINCT * FROM impressions))
SELECT impression_id, ids[1] AS h0, ids[2] AS h1, ids[3] AS h2, CAST(len(ids) AS INTEGER) AS n_history FROM h
"""

USER_SESSIONS_SQL = ITEMS_SQL_CTE + """
, clicks AS (SELECT impression_id, count(*) FILTER (WHERE clicked) AS c FROM items GROUP BY impression_id),
ordered AS (SELECT i.user_id, i.impression_id, i.imp_time, coalesce(c.c, 0) AS c,
                   lag(i.imp_time) OVER (PARTITION BY i.user_id ORDER BY i.imp_time, i.impression_id) AS prev
            FROM imp i LEFT JOIN clicks c USING (impression_id)),
marked AS (SELECT *, sum(CASE WHEN prev IS NULL OR imp_time - prev > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
                      OVER (PARTITION BY user_id ORDER BY imp_time, impression_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
           FROM ordered)
SELECT user_id, min(imp_time) AS session_start, max(imp_time) + INTERVAL 30 MINUTES AS session_end,
       count(*) AS impressions, CAST(sum(c) AS BIGINT) AS clicks
FROM marked GROUP BY user_id, sid
"""

TRANSITIONS_SQL_CTE = """
WITH h AS (SELECT list_transform(list_filter(string_split_regex(history, ' +'), lambda x: x <> ''),
                                 lambda x: TRY_CAST(x AS BIGINT)) AS ids
           FROM (SELECT DISTINCT * FROM impressions)),
steps AS (SELECT ids[i] AS a, ids[i + 1] AS b FROM (SELECT ids, unnest(range(1, len(ids))) AS i FROM h)),
edges AS (SELECT a AS src, b AS dst, count(*) AS w FROM steps
          WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b GROUP BY a, b)
"""

LINK_CONTRIBUTIONS_SQL = TRANSITIONS_SQL_CTE + """
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS contribution FROM edges
"""

ARTICLE_PARTITION_PROFILE_SQL = ITEMS_SQL_CTE + """
SELECT CAST(((article_id % 16) + 16) % 16 AS INTEGER) AS partition, count(*) AS rows,
       count(DISTINCT article_id) AS keys
FROM items GROUP BY 1
"""

COMPACT_IMPRESSIONS_SQL = "SELECT * FROM impressions"

ARTICLE_COUNTS_APPEND_SQL = ITEMS_SQL_CTE + """
SELECT article_id, day, count(*) AS clicks FROM items WHERE clicked GROUP BY article_id, day
"""

ARTICLE_COUNTS_UPSERT_SQL = ITEMS_SQL_CTE + """
, d AS (SELECT article_id, day, count(*) AS clicks FROM items WHERE clicked GROUP BY article_id, day)
SELECT article_id, arg_min(clicks, day) AS num, arg_max(clicks, day) AS newnum FROM d GROUP BY article_id
"""

TREND_SERIES_FROM_IMPRESSIONS_SQL = ITEMS_SQL_CTE + """
, first AS (SELECT article_id, min(day) AS d0 FROM items GROUP BY article_id),
per_day AS (SELECT i.article_id, CAST(date_diff('day', f.d0, i.day) + 1 AS INTEGER) AS k,
                   count(*) FILTER (WHERE i.clicked) AS clicks
            FROM items i JOIN first f USING (article_id) GROUP BY 1, 2),
arts AS (SELECT article_id FROM first WHERE d0 + INTERVAL 9 DAY <= DATE '2020-09-30'),
h AS (SELECT article_id, CAST(x AS INTEGER) AS h FROM arts, range(1, 6) t(x))
SELECT h.article_id,
       CAST(coalesce((SELECT clicks FROM per_day p WHERE p.article_id = h.article_id AND p.k = 1), 0) AS DOUBLE) AS day1,
       CAST(coalesce((SELECT clicks FROM per_day p WHERE p.article_id = h.article_id AND p.k = 2), 0) AS DOUBLE) AS day2,
       CAST(coalesce((SELECT clicks FROM per_day p WHERE p.article_id = h.article_id AND p.k = 3), 0) AS DOUBLE) AS day3,
       CAST(coalesce((SELECT clicks FROM per_day p WHERE p.article_id = h.article_id AND p.k = 4), 0) AS DOUBLE) AS day4,
       CAST(coalesce((SELECT clicks FROM per_day p WHERE p.article_id = h.article_id AND p.k = 5), 0) AS DOUBLE) AS day5,
       CAST(h.h AS DOUBLE) AS daydiff,
       CAST(coalesce((SELECT clicks FROM per_day p WHERE p.article_id = h.article_id AND p.k = 5 + h.h), 0) AS DOUBLE) AS score
FROM h
"""

STREAM_IMPRESSIONS_SQL = "SELECT DISTINCT * FROM impressions"

STREAM_HOURLY_CLICKS_SQL = ITEMS_SQL_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, imp_time) AS window_start, article_id, count(*) AS clicks
FROM items
WHERE clicked AND received_at <= time_bucket(INTERVAL 1 HOUR, imp_time) + INTERVAL 7 HOUR
GROUP BY 1, 2
"""



def _unrolled_rank_sql(rounds: int) -> str:
    steps = [
        f"r{k} AS (SELECT n.node, 0.15 + 0.85 * coalesce(c.s, 0.0) AS rank FROM nodes n LEFT JOIN "
        f"(SELECT norm.dst, sum(norm.p * r{k - 1}.rank) AS s FROM norm JOIN r{k - 1} ON r{k - 1}.node = norm.src "
        f"GROUP BY norm.dst) c ON c.dst = n.node)"
        for k in range(1, rounds + 1)
    ]
    return ",\n".join(steps) + f"\nSELECT node AS article_id, rank FROM r{rounds}"


TRANSITION_RANK_SQL = TRANSITIONS_SQL_CTE + """
, nodes AS (SELECT DISTINCT x AS node FROM (SELECT unnest(ids) AS x FROM h) WHERE x IS NOT NULL),
norm AS (SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS p FROM edges),
r0 AS (SELECT node, 1.0::DOUBLE AS rank FROM nodes),
""" + _unrolled_rank_sql(10)
