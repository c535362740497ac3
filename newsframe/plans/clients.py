"""Jobs over raw client log lines ``device_id-json``.

A line splits at its first hyphen only (the JSON itself contains hyphens); the payload is
trimmed and parsed with a declared schema. Payloads that are not one JSON object are
quarantined unchanged. Identical lines count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from newsframe.functions.collections import chunk_array, columns_to_map
from newsframe.functions.text import trim_whitespace
from newsframe.session import fresh_dir
from newsframe.sources.tables import read_table

PAYLOAD_SCHEMA = StructType(
    [
        StructField("device_id", LongType()),
        StructField("device_type", StringType()),
        StructField("ip", StringType()),
        StructField("cn", StringType()),
        StructField("timestamp", DoubleType()),
        StructField(
            "reads",
            ArrayType(
                StructType(
                    [
                        StructField("article_id", LongType()),
                        StructField("secs", IntegerType()),
                        StructField("scroll", IntegerType()),
                    ]
                )
            ),
        ),
        StructField("ab", StructType([StructField("exp", StringType()), StructField("bucket", IntegerType())])),
    ]
)

PARSED_SCHEMA = StructType(
    [
        StructField("line_key", StringType()),
        StructField("device_id", LongType()),
        StructField("device_type", StringType()),
        StructField("ip", StringType()),
        StructField("cn", StringType()),
        StructField("event_time", TimestampType()),
        StructField("n_reads", IntegerType()),
        StructField("ab_exp", StringType()),
        StructField("ab_bucket", IntegerType()),
    ]
)
PARSED_COLUMNS = [f.name for f in PARSED_SCHEMA.fields]

# Region codes of the client's ``cn`` field and their display names.
REGIONS = [
    ("cn-north", "North"),
    ("cn-east", "East"),
    ("cn-south", "South"),
    ("cn-west", "West"),
    ("hk", "Hong Kong"),
    ("sg", "Singapore"),
]


def split_line(line: Column) -> tuple[Column, Column]:
    """Key before the first hyphen, and the trimmed payload after it."""
    parts = F.split(line, "-", 2)
    return F.get(parts, 0), trim_whitespace(F.get(parts, 1))


def json_object(payload: str) -> Column:
    """The payload as a variant if it is exactly one valid JSON object, else null.

    Inside brackets, text behind the object or a second object no longer parses as one item.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    items = F.try_variant_get(whole, "$", "array<variant>")
    single = (F.size(items) == 1) & F.try_variant_get(whole, "$[0]", "map<string,variant>").isNotNull()
    return F.when(single, F.get(items, 0))


def repeats_a_key(payload: str) -> Column:
    """Whether the payload is one JSON object that only lacks a variant because a key occurs twice in it."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    objects = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit("]")), "array<map<string,string>>", strict)
    return F.coalesce((F.size(objects) == 1) & F.get(objects, 0).isNotNull(), F.lit(False))


def typed(value: Column, kind: StructType) -> Column:
    """A JSON object's fields with the types of ``kind``; a field of another type is null and spoils no other."""
    fields = []
    for f in kind.fields:
        path = f"$.{f.name}"
        if isinstance(f.dataType, StructType):
            field = typed(F.try_variant_get(value, path, "variant"), f.dataType)
        elif isinstance(f.dataType, ArrayType):
            field = F.transform(F.try_variant_get(value, path, "array<variant>"), lambda x: typed(x, f.dataType.elementType))
        else:
            field = F.try_variant_get(value, path, f.dataType.simpleString())
        fields.append(field.alias(f.name))
    return F.struct(*fields)


def keyed_lines(df: DataFrame) -> DataFrame:
    """``(line, line_key, payload, j, valid)`` for each distinct line."""
    key, payload = split_line(F.col("line"))
    out = df.select("line").distinct().select("line", key.alias("line_key"), payload.alias("payload"))
    out = out.withColumn("_v", json_object("payload"))
    known = F.col("_v").isNotNull()
    out = out.withColumn("valid", known | F.when(~known, repeats_a_key("payload")))
    # Of a repeated key, the last value counts.
    fields = F.when(known, typed(F.col("_v"), PAYLOAD_SCHEMA)).when(F.col("valid"), F.from_json("payload", PAYLOAD_SCHEMA))
    return out.withColumn("j", fields).drop("_v")


def parsed_columns(j: str = "j") -> list[Column]:
    return [
        F.col(f"{j}.device_id").alias("device_id"),
        F.col(f"{j}.device_type").alias("device_type"),
        F.col(f"{j}.ip").alias("ip"),
        F.col(f"{j}.cn").alias("cn"),
        F.timestamp_seconds(F.col(f"{j}.timestamp")).alias("event_time"),
        F.coalesce(F.size(F.col(f"{j}.reads")), F.lit(0)).cast("int").alias("n_reads"),
        F.col(f"{j}.ab.exp").alias("ab_exp"),
        F.col(f"{j}.ab.bucket").alias("ab_bucket"),
    ]


def parse_lines(df: DataFrame) -> DataFrame:
    """Parsed rows of the valid lines of ``df``, with their ``reads`` array kept."""
    k = keyed_lines(df).where("valid")
    return k.select("line_key", *parsed_columns(), F.col("j.reads").alias("reads"))


def parsed(spark: SparkSession, tables: str) -> DataFrame:
    return parse_lines(read_table(spark, tables, "client_logs"))


def parse_client_logs(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Ingest client lines: parsed rows to one table, unparsable lines unchanged to a quarantine."""
    out = out_dir or fresh_dir(spark, "client_logs")
    k = keyed_lines(read_table(spark, tables, "client_logs")).cache()
    try:
        k.where(~F.col("valid")).select("line").write.mode("overwrite").parquet(f"{out}/quarantine")
        k.where("valid").select("line_key", *parsed_columns()).write.mode("overwrite").parquet(f"{out}/parsed")
    finally:
        k.unpersist()
    return spark.read.parquet(f"{out}/parsed")


def client_reads_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One typed row per element of each line's reads, with its position."""
    p = parsed(spark, tables)
    return p.select("device_id", "event_time", F.posexplode("reads").alias("pos", "r")).select(
        "device_id", "event_time", F.col("pos").cast("int"), "r.article_id", "r.secs", "r.scroll"
    )


def most_read_article(spark: SparkSession, tables: str) -> Column:
    """The most read article id (ties to the smaller id), as a scalar subquery."""
    r = client_reads_rows(spark, tables).where(F.col("article_id").isNotNull())
    top = r.groupBy("article_id").count().orderBy(F.desc("count"), "article_id").limit(1).select("article_id")
    return top.scalar()


def reads_summary(spark: SparkSession, tables: str, article: int | None = None) -> DataFrame:
    """Array facts per line: size, first and last read, membership of one article, pairs.

    ``article`` defaults to the most read article.
    """
    p = parsed(spark, tables)
    ids = F.coalesce(F.transform("reads", lambda r: r["article_id"]), F.array().cast("array<bigint>"))
    probe = F.lit(article).cast("bigint") if article is not None else most_read_article(spark, tables)
    n = F.size(ids)
    pairs = chunk_array(ids, 2)
    return p.select(
        "device_id",
        "event_time",
        n.cast("int").alias("n_reads"),
        F.get(ids, 0).alias("first_article"),
        F.get(ids, n - 1).alias("last_article"),
        F.coalesce(F.array_contains(ids, probe), F.lit(False)).alias("has_p"),
        pairs.alias("pairs"),
    )


def client_field_map(spark: SparkSession, tables: str) -> DataFrame:
    """Chosen fields as a name-to-text map per line, and the experiment read back from it."""
    p = parsed(spark, tables)
    m = columns_to_map(["device_type", "ip", "cn", "ab_exp"])
    return p.select("device_id", "event_time", m.alias("fields")).withColumn(
        "exp", F.col("fields").getItem("ab_exp")
    )


def client_log_json_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Single values from each distinct line's payload text, without a schema.

    The top-level field is read with ``json_tuple`` and nested ones by JSON path.
    """
    df = read_table(spark, tables, "client_logs").select("line").distinct()
    key, payload = split_line(F.col("line"))
    df = df.select(key.alias("line_key"), payload.alias("p"))
    # A malformed payload may still yield some fields.
    valid = json_object("p").isNotNull() | repeats_a_key("p")
    top = df.select("line_key", "p", F.json_tuple("p", "device_type").alias("_device_type"))
    return top.select(
        "line_key",
        F.when(valid, F.col("_device_type")).alias("device_type"),
        F.when(valid, F.get_json_object("p", "$.reads[0].article_id")).alias("first_article"),
        F.when(valid, F.get_json_object("p", "$.ab.exp")).alias("ab_exp"),
    )


def client_log_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Each row wrapped as ``{"basic": "<{"device": "<{device_id, device_type}>"}>"}``."""
    p = parsed(spark, tables)
    inner = F.to_json(F.struct("device_id", "device_type"))
    middle = F.to_json(F.struct(inner.alias("device")))
    return p.select("device_id", "event_time", F.to_json(F.struct(middle.alias("basic"))).alias("envelope"))


def device_read_lists(spark: SparkSession, tables: str) -> DataFrame:
    """All article ids each device read, repeats kept, ascending."""
    r = client_reads_rows(spark, tables)
    return r.groupBy("device_id").agg(F.sort_array(F.collect_list("article_id")).alias("articles"))


def device_type_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Per device, its distinct ``type:region`` texts, sorted and comma-joined."""
    p = parsed(spark, tables).where(F.col("device_type").isNotNull() & F.col("cn").isNotNull())
    pair = F.concat("device_type", F.lit(":"), "cn")
    return p.groupBy("device_id").agg(F.concat_ws(",", F.array_sort(F.collect_set(pair))).alias("pairs"))


def device_region_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Region names decoded through the broadcast code table; unknown codes get 'unknown'."""
    lookup = spark.createDataFrame(REGIONS, "cn string, region string")
    p = parsed(spark, tables)
    return p.join(F.broadcast(lookup), "cn", "left").select(
        "device_id", "event_time", "cn", F.coalesce("region", F.lit("unknown")).alias("region")
    )


def device_subnet_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Devices and lines per network prefix: the address before its last dot."""
    p = parsed(spark, tables).where(F.col("ip").isNotNull())
    subnet = F.when(F.col("ip").contains("."), F.regexp_extract("ip", r"(?s)^(.*)\.", 1)).otherwise(F.col("ip"))
    return p.groupBy(subnet.alias("subnet")).agg(
        F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("lines")
    )


def approx_dwell_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reading seconds per device type."""
    p = parsed(spark, tables).select(F.lower(trim_whitespace("device_type")).alias("device_type"), "reads")
    r = p.where(F.col("device_type").isNotNull()).select("device_type", F.explode("reads").alias("r"))
    r = r.where(F.col("r.secs").isNotNull())
    q = F.percentile_approx("r.secs", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("device_type").agg(q.alias("q")).select(
        "device_type",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def json_roundtrip(spark: SparkSession, path: str) -> DataFrame:
    """Read parsed client rows back from JSON lines with an inferred schema, then retype them."""
    from newsframe.sources.files import cast_to_schema, read_json_lines

    return cast_to_schema(read_json_lines(spark, path), PARSED_SCHEMA)


# Reference SQL (DuckDB, tables as views named after them): distinct lines split at the
# first hyphen, payload trimmed, and the parsed rows of valid JSON objects.
LINES_SQL_CTE = """
WITH l AS (SELECT DISTINCT line FROM client_logs),
s AS (SELECT line,
             CASE WHEN strpos(line, '-') > 0 THEN substr(line, 1, strpos(line, '-') - 1) ELSE line END AS line_key,
             CASE WHEN strpos(line, '-') > 0 THEN trim(substr(line, strpos(line, '-') + 1), ' \t\n\r') END AS payload
      FROM l),
v0 AS (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END
                AS valid FROM s),
v AS (SELECT line, line_key, valid, CASE WHEN valid THEN payload END AS payload FROM v0),
p AS (SELECT line_key, payload,
             TRY_CAST(json_extract_string(payload, '$.device_id') AS BIGINT) AS device_id,
             json_extract_string(payload, '$.device_type') AS device_type,
             json_extract_string(payload, '$.ip') AS ip,
             json_extract_string(payload, '$.cn') AS cn,
             to_timestamp(TRY_CAST(json_extract_string(payload, '$.timestamp') AS DOUBLE)) AS event_time,
             CAST(coalesce(json_array_length(payload, '$.reads'), 0) AS INTEGER) AS n_reads,
             json_extract_string(payload, '$.ab.exp') AS ab_exp,
             TRY_CAST(json_extract_string(payload, '$.ab.bucket') AS INTEGER) AS ab_bucket
      FROM v WHERE valid),
reads AS (SELECT device_id, event_time, CAST(pos AS INTEGER) AS pos,
                 TRY_CAST(json_extract_string(r, '$.article_id') AS BIGINT) AS article_id,
                 TRY_CAST(json_extract_string(r, '$.secs') AS INTEGER) AS secs,
                 TRY_CAST(json_extract_string(r, '$.scroll') AS INTEGER) AS scroll, device_type
          FROM (SELECT device_id, event_time, device_type,
                       unnest(range(len(CAST(json_extract(payload, '$.reads') AS JSON[])))) AS pos,
                       unnest(CAST(json_extract(payload, '$.reads') AS JSON[])) AS r
                FROM p WHERE json_type(payload, '$.reads') = 'ARRAY'))
"""

PARSED_CLIENT_SQL = LINES_SQL_CTE + """
SELECT line_key, device_id, device_type, ip, cn, event_time, n_reads, ab_exp, ab_bucket FROM p
"""

CLIENT_READS_SQL = LINES_SQL_CTE + "SELECT device_id, event_time, pos, article_id, secs, scroll FROM reads"

DEVICE_READ_LISTS_SQL = LINES_SQL_CTE + """
SELECT device_id, list_sort(list(article_id)) AS articles FROM reads GROUP BY device_id
"""

DEVICE_TYPE_SETS_SQL = LINES_SQL_CTE + """
SELECT device_id, string_agg(DISTINCT device_type || ':' || cn, ',' ORDER BY device_type || ':' || cn) AS pairs
FROM p WHERE device_type IS NOT NULL AND cn IS NOT NULL GROUP BY device_id
"""

DEVICE_REGION_SQL = LINES_SQL_CTE + """
SELECT device_id, event_time, cn,
       CASE cn WHEN 'cn-north' THEN 'North' WHEN 'cn-east' THEN 'East' WHEN 'cn-south' THEN 'South'
               WHEN 'cn-west' THEN 'West' WHEN 'hk' THEN 'Hong Kong' WHEN 'sg' THEN 'Singapore'
               ELSE 'unknown' END AS region
FROM p
"""

DEVICE_SUBNET_SQL = LINES_SQL_CTE + """
SELECT CASE WHEN strpos(ip, '.') > 0 THEN regexp_extract(ip, '^(.*)[.]', 1) ELSE ip END AS subnet,
       count(DISTINCT device_id) AS devices, count(*) AS lines
FROM p WHERE ip IS NOT NULL GROUP BY 1
"""

JSON_PATHS_SQL = LINES_SQL_CTE + """
SELECT line_key,
       CASE WHEN valid THEN json_extract_string(payload, '$.device_type') END AS device_type,
       CASE WHEN valid THEN json_extract_string(payload, '$.reads[0].article_id') END AS first_article,
       CASE WHEN valid THEN json_extract_string(payload, '$.ab.exp') END AS ab_exp
FROM v
"""

