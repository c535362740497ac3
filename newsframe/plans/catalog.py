"""Table work over ``articles``: profiles, exports, dates, subtotals and duplicate search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from newsframe.functions.dates import month_label, parse_pub_day
from newsframe.functions.text import (
    SQL_WHITESPACE_CLASS,
    is_blank,
    register_clean_text,
    strip_whitespace,
    trim_whitespace,
)
from newsframe.operators.indexing import dense_index
from newsframe.operators.layout import spread
from newsframe.operators.segment import clean_words
from newsframe.session import cut_lineage, fresh_dir
from newsframe.sources.files import read_csv_multiline, write_csv, write_json_lines
from newsframe.sources.tables import read_table

ARTICLE_SCHEMA = StructType(
    [
        StructField("article_id", LongType()),
        StructField("pub_date", StringType()),
        StructField("tag", StringType()),
        StructField("headline", StringType()),
        StructField("content", StringType()),
    ]
)


def profile_articles(spark: SparkSession, tables: str) -> DataFrame:
    """One row per column: its name, SQL type, non-null count and, for text, blank count."""
    df = read_table(spark, tables, "articles")
    types = df.dtypes
    aggs = []
    for i, (name, typ) in enumerate(types):
        aggs.append(F.count(F.col(name)).alias(f"_nn{i}"))
        aggs.append((F.count_if(is_blank(name)) if typ == "string" else F.lit(None).cast("bigint")).alias(f"_bl{i}"))
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column"),
                    F.lit(typ).alias("type"),
                    F.col(f"_nn{i}").alias("non_null"),
                    F.col(f"_bl{i}").cast("bigint").alias("blank"),
                )
                for i, (name, typ) in enumerate(types)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def articles_as_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every column as text, the body dropped; dropping an absent column is not an error."""
    # Dropping by name ignores names the table lacks, so exports that list extra body
    # columns (such as an HTML body) work on either layout.
    df = read_table(spark, tables, "articles").drop("content", "body_html")
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def normalize_pub_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Publication day parsed from free-form text, and its ``yyyy-MM`` month."""
    df = read_table(spark, tables, "articles").select("article_id", parse_pub_day("pub_date").alias("pub_day"))
    return df.withColumn("month", month_label("pub_day"))


def dense_article_index(spark: SparkSession, tables: str) -> DataFrame:
    """A gap-free 0-based index of all articles by publication day (nulls last), then id."""
    df = read_table(spark, tables, "articles").select("article_id", parse_pub_day("pub_date").alias("pub_day"))
    idx = dense_index(df, [F.col("pub_day").asc_nulls_last(), F.col("article_id").asc()], name="idx")
    return idx.select("article_id", "idx")


def _tag_month(spark: SparkSession, tables: str) -> DataFrame:
    df = read_table(spark, tables, "articles")
    return df.select(
        trim_whitespace("tag").alias("tag"),
        month_label(parse_pub_day("pub_date")).alias("month"),
        F.coalesce(F.length(trim_whitespace("headline")) > 0, F.lit(False)).alias("has_headline"),
        F.coalesce(F.length("content"), F.lit(0)).alias("chars"),
    )


_DIMS = ["tag", "month", "has_headline"]


def _with_gid(grouped) -> DataFrame:
    measures = [F.count(F.lit(1)).alias("articles"), F.sum("chars").cast("bigint").alias("chars")]
    return grouped.agg(F.grouping_id().cast("int").alias("gid"), *measures).select(*_DIMS, "gid", "articles", "chars")


def tag_month_grouping_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and body sizes by (category, month) and by (category, headline presence)."""
    df = _tag_month(spark, tables)
    return _with_gid(df.groupingSets([["tag", "month"], ["tag", "has_headline"]], *_DIMS))


def tag_month_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Prefix subtotals over category, month and headline presence, with a grand total."""
    return _with_gid(_tag_month(spark, tables).rollup(*_DIMS))


def tag_month_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Subtotals for every subset of category, month and headline presence."""
    return _with_gid(_tag_month(spark, tables).cube(*_DIMS))


def tag_share_of_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Each trimmed category's share of all articles, in percent; null tags form one row."""
    df = read_table(spark, tables, "articles").select(trim_whitespace("tag").alias("tag"))
    counts = df.groupBy("tag").agg(F.count(F.lit(1)).alias("articles"))
    total = counts.agg(F.sum("articles").cast("double")).scalar()
    return counts.select("tag", "articles", (F.lit(100.0) * F.col("articles") / total).alias("share"))


def distinct_tags(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct trimmed, non-empty categories."""
    df = read_table(spark, tables, "articles").select(trim_whitespace("tag").alias("tag"))
    return df.where(F.length("tag") > 0).distinct()


def articles_matching(spark: SparkSession, tables: str, tag: str | None = None, text: str | None = None) -> DataFrame:
    """Articles of category ``tag`` whose headline or body contains ``text``.

    Without arguments the most common category is used, with its first character as text.
    """
    df = read_table(spark, tables, "articles")
    trimmed = trim_whitespace("tag")
    if tag is None:
        top = (
            df.select(trimmed.alias("t"))
            .where(F.length("t") > 0)
            .groupBy("t")
            .count()
            .orderBy(F.desc("count"), "t")
            .limit(1)
        )
        t = top.select("t").scalar()
    else:
        t = F.lit(tag)
    s = F.lit(text) if text is not None else F.substring(t, 1, 1)
    hit = F.coalesce(F.col("headline").contains(s), F.lit(False)) | F.coalesce(F.col("content").contains(s), F.lit(False))
    return df.where((trimmed == t) & hit).select("article_id", "headline")


def articles_to_json(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every article as one JSON object per line, written with overwrite and read back as text."""
    out = out_dir or fresh_dir(spark, "articles_json")
    write_json_lines(read_table(spark, tables, "articles").select(*ARTICLE_SCHEMA.fieldNames()), out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.article_id").cast("bigint").alias("article_id"), F.col("value").alias("json"))


def news_csv_roundtrip(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Articles exported to CSV with a header and read back unchanged, multi-line bodies included."""
    out = out_dir or fresh_dir(spark, "articles_csv")
    write_csv(read_table(spark, tables, "articles").select(*ARTICLE_SCHEMA.fieldNames()), out)
    text_schema = StructType([StructField(f.name, StringType()) for f in ARTICLE_SCHEMA.fields])
    back = read_csv_multiline(spark, out, text_schema, exact=True)
    return back.withColumn("article_id", F.col("article_id").try_cast("bigint"))


def sql_clean_text_function(spark: SparkSession, tables: str) -> DataFrame:
    """Register ``clean_text`` for SQL and apply it to every headline in a SQL query."""
    register_clean_text(spark)
    read_table(spark, tables, "articles").createOrReplaceTempView("articles")
    return spark.sql("SELECT article_id, clean_text(headline) AS clean_headline FROM articles")


def read_word_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Stop list and user lexicon as clean, distinct ``(list, word)`` rows for joining."""
    stop = clean_words(read_table(spark, tables, "stopwords")).select(F.lit("stop").alias("list"), "word")
    lex = clean_words(read_table(spark, tables, "lexicon")).select(F.lit("lexicon").alias("list"), "word")
    return stop.unionByName(lex)


def body_keys(spark: SparkSession, tables: str) -> DataFrame:
    """``(article_id, key)``: the body with all whitespace deleted; null and empty keys dropped."""
    df = read_table(spark, tables, "articles").select("article_id", strip_whitespace("content").alias("key"))
    return df.where(F.length("key") > 0)


def exact_duplicate_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of two or more articles whose whitespace-free bodies are identical."""
    # Group on a SHA-256 digest of the key: 32 bytes per row cross the shuffle instead of
    # whole bodies, and member lists are built partially on each task before it.
    keyed = body_keys(spark, tables).select("article_id", F.sha2(F.col("key"), 256).alias("digest"))
    groups = keyed.groupBy("digest").agg(
        F.min("article_id").alias("canonical_id"),
        F.sort_array(F.collect_list("article_id")).alias("members"),
        F.count(F.lit(1)).cast("int").alias("n"),
    )
    return groups.where(F.col("n") >= 2).select("canonical_id", "members", "n")


def shingle_set(width: int = 5) -> Column:
    """The distinct ``width``-character substrings of the column ``key``."""
    n = F.length("key")
    # A zero-width lookahead at every position captures the next ``width`` characters in one
    # linear pass; positional substrings would rescan the UTF-8 text from its start each time.
    every = F.regexp_extract_all("key", F.lit(f"(?s)(?=(.{{{width}}}))"), 1)
    return F.array_distinct(F.when(n < width, F.array("key")).otherwise(every))


def shingle_sets(keys: DataFrame, width: int = 5) -> DataFrame:
    """``(id, shingle)``: the distinct ``width``-character substrings of each key."""
    return keys.select("id", F.explode(shingle_set(width)).alias("shingle"))


def similar_pairs(sh: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, jaccard)`` with ``a < b`` for sets of ``(id, shingle)`` at or above ``threshold``.

    Shingles are ordered rarest first and each set contributes only its prefix of
    ``size - ceil(threshold * size) + 1`` shingles; two sets that reach the threshold must
    share a prefix shingle. Candidates sharing one are verified by joining their shingles.
    """
    from pyspark.sql import Window

    freq = sh.groupBy("shingle").agg(F.count(F.lit(1)).alias("_df"))
    sizes = sh.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    ranked = sh.join(freq, "shingle").join(sizes, "id")
    order = Window.partitionBy("id").orderBy("_df", "shingle")
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9)) + 1
    prefix = ranked.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= prefix_len)
    pa = prefix.select(F.col("id").alias("a"), "shingle", F.col("n").alias("na"))
    pb = prefix.select(F.col("id").alias("b"), "shingle", F.col("n").alias("nb"))
    cands = (
        pa.join(pb, "shingle")
        .where(
            (F.col("a") < F.col("b"))
            & (F.col("nb") >= F.col("na") * F.lit(threshold) - F.lit(1e-9))
            & (F.col("na") >= F.col("nb") * F.lit(threshold) - F.lit(1e-9))
        )
        .select("a", "b", "na", "nb")
        .distinct()
    )
    a_sh = sh.select(F.col("id").alias("a"), "shingle")
    b_sh = sh.select(F.col("id").alias("b"), "shingle")
    common = (
        cands.join(a_sh, "a")
        .join(b_sh, ["b", "shingle"])
        .groupBy("a", "b", "na", "nb")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    jac = F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))
    return common.select("a", "b", jac.alias("jaccard")).where(F.col("jaccard") >= F.lit(threshold) - F.lit(1e-12))


def distinct_bodies(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(digest, rep, article_id)`` for every article with a body, and ``(id, key)`` of one representative per body.

    The representative is the article with the smallest id, so a large group of reposts does
    not multiply the work on pairs.
    """
    keyed = cut_lineage(
        spread(body_keys(spark, tables)).select("article_id", "key", F.sha2(F.col("key"), 256).alias("digest"))
    )
    reps = keyed.groupBy("digest").agg(F.min("article_id").alias("rep"))
    members = keyed.select("digest", "article_id").join(reps, "digest").select("digest", "rep", "article_id")
    rep_keys = keyed.join(reps.select(F.col("rep").alias("article_id")), "article_id", "left_semi")
    return members, rep_keys.select(F.col("article_id").alias("id"), "key")


def near_duplicate_links(spark: SparkSession, tables: str, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """``(digest, rep, article_id)`` for every article with a body, and the similar pairs of representatives.

    Exact, without comparing all pairs: pairs of representatives are found by prefix filtering.
    """
    members, rep_keys = distinct_bodies(spark, tables)
    return members, similar_pairs(shingle_sets(rep_keys), threshold)


def member_pairs(members: DataFrame, rep_pairs: DataFrame, score: str) -> DataFrame:
    """Pairs of representatives expanded to their members, and the members of each group of equal bodies with score 1."""
    ma = members.select(F.col("rep").alias("a"), F.col("article_id").alias("x"))
    mb = members.select(F.col("rep").alias("b"), F.col("article_id").alias("y"))
    across = rep_pairs.join(ma, "a").join(mb, "b").select(
        F.least("x", "y").alias("article_a"), F.greatest("x", "y").alias("article_b"), score
    )
    wa = members.select("digest", F.col("article_id").alias("article_a"))
    wb = members.select("digest", F.col("article_id").alias("article_b"))
    within = wa.join(wb, "digest").where(F.col("article_a") < F.col("article_b")).select(
        "article_a", "article_b", F.lit(1.0).alias(score)
    )
    return across.unionByName(within)


def near_duplicate_articles(spark: SparkSession, tables: str, threshold: float = 0.8) -> DataFrame:
    """All article pairs whose shingle sets have Jaccard similarity at least ``threshold``."""
    members, rep_pairs = near_duplicate_links(spark, tables, threshold)
    return member_pairs(members, rep_pairs, "jaccard")


def colliding_pairs(bodies: DataFrame, bands: int, rows: int, features: int = 1 << 24) -> DataFrame:
    """Pairs ``a < b`` of ``bodies`` (``id``, ``key``) that agree in a band of ``rows`` minimum hashes of their shingles.

    Two bodies of Jaccard similarity ``j`` meet with probability ``1 - (1 - j**rows)**bands``.
    """
    from pyspark.ml.feature import HashingTF, MinHashLSH
    from pyspark.ml.functions import vector_to_array

    vec = HashingTF(inputCol="sh", outputCol="v", numFeatures=features, binary=True).transform(bodies.select("id", shingle_set().alias("sh")))
    model = MinHashLSH(inputCol="v", outputCol="h", numHashTables=bands * rows, seed=7).fit(vec)
    least = [vector_to_array(F.col("h")[i])[0] for i in range(bands * rows)]
    keys = F.array(*(F.xxhash64(F.lit(b), *least[b * rows : (b + 1) * rows]) for b in range(bands)))
    banded = cut_lineage(model.transform(vec).select("id", F.explode(keys).alias("band")))
    return banded.toDF("a", "band").join(banded.toDF("b", "band"), "band").where("a < b").select("a", "b").distinct()


def near_duplicate_articles_approx(spark: SparkSession, tables: str, threshold: float = 0.7, bands: int = 20, rows: int = 4) -> DataFrame:
    """Likely near-duplicate pairs by MinHash LSH, with their Jaccard similarity.

    Distinct bodies that collide are compared by their shingles, and pairs at or above
    ``threshold`` are kept; of those at 0.7 about 99.6 % collide, of unrelated bodies hardly any.
    Only short keys are shuffled to find the pairs, and only bodies with a partner are read again.
    """
    members, bodies = distinct_bodies(spark, tables)
    met = cut_lineage(colliding_pairs(bodies, bands, rows))
    paired = met.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    numbers = F.array_distinct(F.transform(shingle_set(), lambda s: F.hash(s)))
    sets = cut_lineage(bodies.join(paired, "id", "left_semi").select("id", numbers.alias("s")))
    both = met.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    both = both.select("a", "b", F.size("sa").alias("na"), F.size("sb").alias("nb"), F.size(F.array_intersect("sa", "sb")).alias("common"))
    alike = both.select("a", "b", (F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))).alias("estimate"))
    return member_pairs(members, alike.where(F.col("estimate") >= threshold), "estimate")


# Reference SQL (DuckDB, tables as views named after them).
_WS = SQL_WHITESPACE_CLASS


class _Sql:
    def __init__(self, template: str):
        self.template = template

    def format(self, c: str) -> str:
        return self.template.replace("{c}", c)


_TRIM = _Sql("regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')")
_STRIP = _Sql("regexp_replace({c}, '" + _WS + "+', '', 'g')")
_PUB_DAY = (
    "CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_STRPTIME({t}, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN CAST(TRY_STRPTIME({t}, '%Y/%m/%d') AS DATE) "
    "WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN CAST(TRY_STRPTIME(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END"
).replace("{{", "{").replace("}}", "}").replace("{t}", _TRIM.format(c="pub_date"))

TRIMMED_TAG_SQL = _TRIM.format(c="tag")

PUB_DATES_SQL = f"""
SELECT article_id, {_PUB_DAY} AS pub_day, substr(CAST({_PUB_DAY} AS VARCHAR), 1, 7) AS month FROM articles
"""

ARTICLES_AS_TEXT_SQL = "SELECT CAST(article_id AS VARCHAR) AS article_id, pub_date, tag, headline FROM articles"

DENSE_ARTICLE_INDEX_SQL = f"""
SELECT article_id, row_number() OVER (ORDER BY {_PUB_DAY} NULLS LAST, article_id) - 1 AS idx FROM articles
"""

_TAG_MONTH = f"""
WITH t AS (SELECT {_TRIM.format(c="tag")} AS tag, substr(CAST({_PUB_DAY} AS VARCHAR), 1, 7) AS month,
                  coalesce(length({_TRIM.format(c="headline")}) > 0, false) AS has_headline,
                  coalesce(length(content), 0) AS chars
           FROM articles)
SELECT tag, month, has_headline, CAST(GROUPING(tag, month, has_headline) AS INTEGER) AS gid,
       count(*) AS articles, CAST(sum(chars) AS BIGINT) AS chars
FROM t GROUP BY """

TAG_MONTH_GROUPING_SETS_SQL = _TAG_MONTH + "GROUPING SETS ((tag, month), (tag, has_headline))"
TAG_MONTH_ROLLUP_SQL = _TAG_MONTH + "ROLLUP (tag, month, has_headline)"
TAG_MONTH_CUBE_SQL = _TAG_MONTH + "CUBE (tag, month, has_headline)"

TAG_SHARE_SQL = f"""
WITH t AS (SELECT {_TRIM.format(c="tag")} AS tag FROM articles)
SELECT tag, count(*) AS articles, 100.0 * count(*) / (SELECT count(*) FROM articles) AS share FROM t GROUP BY tag
"""

DISTINCT_TAGS_SQL = f"""
SELECT DISTINCT {_TRIM.format(c="tag")} AS tag FROM articles WHERE length({_TRIM.format(c="tag")}) > 0
"""

ARTICLES_MATCHING_SQL = f"""
WITH top AS (SELECT {_TRIM.format(c="tag")} AS t, count(*) AS n FROM articles
             WHERE length({_TRIM.format(c="tag")}) > 0 GROUP BY 1 ORDER BY n DESC, t LIMIT 1)
SELECT article_id, headline FROM articles, top
WHERE {_TRIM.format(c="tag")} = top.t
  AND (coalesce(contains(headline, substr(top.t, 1, 1)), false) OR coalesce(contains(content, substr(top.t, 1, 1)), false))
"""

CLEAN_HEADLINE_SQL = f"SELECT article_id, {_STRIP.format(c='headline')} AS clean_headline FROM articles"

WORD_LISTS_SQL = f"""
SELECT DISTINCT 'stop' AS list, lower({_TRIM.format(c="word")}) AS word FROM stopwords
WHERE length({_TRIM.format(c="word")}) > 0
UNION ALL
SELECT DISTINCT 'lexicon' AS list, lower({_TRIM.format(c="word")}) AS word FROM lexicon
WHERE length({_TRIM.format(c="word")}) > 0
"""

EXACT_DUPLICATES_SQL = f"""
WITH k AS (SELECT article_id, {_STRIP.format(c="content")} AS key FROM articles)
SELECT min(article_id) AS canonical_id, list_sort(list(article_id)) AS members, CAST(count(*) AS INTEGER) AS n
FROM k WHERE length(key) > 0 GROUP BY key HAVING count(*) >= 2
"""

ROUNDTRIP_ARTICLES_SQL = "SELECT article_id, pub_date, tag, headline, content FROM articles"
