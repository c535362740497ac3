"""The popularity forecast: typed series, training lines, the regression and its report.

Training lines hold five daily read counts, a horizon ``daydiff`` and the label ``score``
(reads on day ``5 + daydiff``). Scoring rows arrive as text and are conformed to typed
columns first. The model is Spark ML's elastic-net linear regression; predictions are a
column expression of its coefficients, so scoring is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from newsframe.functions.text import trim_whitespace
from newsframe.plans.behaviour import trend_series_from_impressions
from newsframe.session import cut_lineage
from newsframe.sources.files import read_delimited, write_json_by_key
from newsframe.sources.tables import read_table

FEATURES = ["day1", "day2", "day3", "day4", "day5", "daydiff"]
TRAIN_COLUMNS = FEATURES + ["score"]
TRAIN_SCHEMA = StructType([StructField(c, DoubleType()) for c in TRAIN_COLUMNS])

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def typed_id(c) -> Column:
    t = trim_whitespace(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def typed_number(c) -> Column:
    t = trim_whitespace(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def conform_scoring(df: DataFrame) -> DataFrame:
    """Text scoring rows to ``id bigint`` and six doubles; rows with no measure at all drop out."""
    typed = df.select(typed_id(F.col("id")).alias("id"), *[typed_number(F.col(c)).alias(c) for c in FEATURES])
    return typed.dropna(how="all", subset=FEATURES)


def trend_scoring_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring rows with typed columns; bad text becomes null."""
    return conform_scoring(read_table(spark, tables, "trend_scoring"))


def read_training_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated training lines as seven doubles; NaN and empty fields kept."""
    return read_delimited(spark, path, TRAIN_SCHEMA, sep="\t")


def complete(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def finite(c: str) -> Column:
    return complete(c) & (F.abs(F.col(c)) < F.lit(float("inf")))


def clean_training(df: DataFrame) -> DataFrame:
    """One copy of each line with no null or NaN in any of the seven columns."""
    return df.select(*TRAIN_COLUMNS).dropna(how="any").distinct()


def clean_trend_training(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct complete training lines."""
    return clean_training(read_table(spark, tables, "trend_train"))


def fit_coefficients(train: DataFrame, reg: float = 0.3, mix: float = 0.3, max_iter: int = 10) -> tuple[list[float], float]:
    """Elastic-net fit of ``score`` on the six features; repeated lines each count."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    ok = F.lit(True)
    for c in TRAIN_COLUMNS:
        ok = ok & finite(c)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train.where(ok))
    model = LinearRegression(
        featuresCol="features",
        labelCol="score",
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=mix,
        standardization=True,
        fitIntercept=True,
    ).fit(rows)
    return [float(x) for x in model.coefficients.toArray()], float(model.intercept)


def trend_model_fit(spark: SparkSession, tables: str) -> DataFrame:
    """The fitted forecast: six coefficients in feature order, and the intercept."""
    coef, icpt = fit_coefficients(read_table(spark, tables, "trend_train"))
    return spark.createDataFrame([(coef, icpt)], "coefficients array<double>, intercept double")


def prediction(coefficients: list[float], intercept: float) -> Column:
    out = F.lit(float(intercept))
    for c, b in zip(FEATURES, coefficients):
        out = out + F.lit(float(b)) * F.col(c)
    return out


def scorable(df: DataFrame) -> DataFrame:
    ok = F.col("id").isNotNull()
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok)


# Coefficients used when none are given: the mean of the five observed days.
DEFAULT_COEFFICIENTS = [0.2, 0.2, 0.2, 0.2, 0.2, 0.0]
DEFAULT_INTERCEPT = 0.0


def trend_predict_with_coefficients(
    spark: SparkSession, tables: str, coefficients: list[float] | None = None, intercept: float | None = None
) -> DataFrame:
    """A forecast per typed scoring row from given coefficients (feature order) and intercept."""
    coef = DEFAULT_COEFFICIENTS if coefficients is None else coefficients
    icpt = DEFAULT_INTERCEPT if intercept is None else intercept
    rows = scorable(trend_scoring_typed(spark, tables))
    return rows.select("id", "daydiff", prediction(coef, icpt).alias("prediction"))


def trend_scoring_long(spark: SparkSession, tables: str) -> DataFrame:
    """Wide scoring series to long rows: one per row and observed day."""
    t = trend_scoring_typed(spark, tables).where(F.col("id").isNotNull() & F.col("daydiff").isNotNull())
    days = F.explode(F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"day{d}").alias("reads")) for d in range(1, 6)]))
    return t.select("id", "daydiff", days.alias("d")).select("id", "daydiff", "d.day", "d.reads")


def forecast_accuracy(lines: DataFrame, held_out: Column) -> DataFrame:
    """Errors of the forecast on the ``held_out`` lines after fitting on all others, per horizon.

    ``naive_rmse`` is the error of repeating the last observed day. There are no rows if either
    side has no lines.
    """
    lines = cut_lineage(lines.withColumn("_held", held_out))
    fitted, tested = lines.where(~F.col("_held")), lines.where("_held")
    if fitted.isEmpty():
        tested, model = tested.limit(0), F.lit(0.0)
    else:
        model = prediction(*fit_coefficients(fitted))
    rmse = lambda c: F.sqrt(F.avg(F.pow(F.col("score") - c, F.lit(2.0))))
    return tested.groupBy("daydiff").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("score").alias("mean_score"), rmse(F.col("day5")).alias("naive_rmse"), rmse(model).alias("model_rmse")
    )


def trend_forecast_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of the forecast on every fifth article of the behaviour log, fitted on the others."""
    return forecast_accuracy(trend_series_from_impressions(spark, tables), F.col("article_id") % 5 == 0)


def number_text(c: Column) -> Column:
    """Shortest decimal text with at least one digit after the point; 'null' for null."""
    whole = ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))) & (c % F.lit(1.0) == F.lit(0.0))
    short = c.cast("string")
    # Doubles outside 0.001 to 10 million come with an exponent; a decimal writes it out.
    digits = F.when(F.abs(c) < 1, short.try_cast("decimal(38,37)").cast("string")).otherwise(short.try_cast("decimal(38,18)").cast("string"))
    plain = F.when(short.contains("E") & (F.abs(c) > 1e-20), F.regexp_replace(digits, "0+$", "")).otherwise(short)
    text = F.when(whole, F.format_string("%.1f", c)).otherwise(plain)
    return F.coalesce(text, F.lit("null"))


def trend_series_text(spark: SparkSession, tables: str) -> DataFrame:
    """Per article: ``[max day1,...,max day5]`` as text, and its horizons ascending."""
    t = trend_scoring_typed(spark, tables).where(F.col("id").isNotNull())
    g = t.groupBy("id").agg(
        *[F.max(f"day{d}").alias(f"m{d}") for d in range(1, 6)],
        F.sort_array(F.collect_list("daydiff")).alias("_h"),
    )
    real = F.concat(F.lit("["), F.concat_ws(",", *[number_text(F.col(f"m{d}")) for d in range(1, 6)]), F.lit("]"))
    hz = F.array_join(F.transform("_h", lambda x: number_text(x)), ",")
    return g.select("id", real.alias("real_scores"), hz.alias("horizons"))


def forecast_report(
    train: DataFrame, scoring_text: DataFrame, articles: DataFrame, report_dir: str | None = None
) -> DataFrame:
    """Fit, predict every scorable row and report observed and predicted series per headline.

    Predictions are grouped by article and observed series, ordered by horizon; the
    report joins headlines and, when ``report_dir`` is given, is written as JSON lines: one
    report for each article, with all of its series.
    """
    coef, icpt = fit_coefficients(train)
    rows = scorable(conform_scoring(scoring_text)).withColumn("prediction", prediction(coef, icpt))
    real = F.array(*[F.col(f"day{d}") for d in range(1, 6)])
    grouped = rows.groupBy(F.col("id").alias("article_id"), real.alias("real_scores")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("daydiff", "prediction"))), lambda e: e["prediction"]).alias(
            "predicted_scores"
        )
    )
    report = grouped.join(articles.select("article_id", "headline"), "article_id").select(
        "article_id", "headline", "real_scores", "predicted_scores"
    )
    if report_dir is not None:
        report = cut_lineage(report)
        series = F.array_sort(F.collect_list(F.struct("real_scores", "predicted_scores"))).alias("series")
        write_json_by_key(report.groupBy("article_id", "headline").agg(series), "article_id", report_dir)
    return report


# Reference SQL (DuckDB, tables as views named after them).
_T = "regexp_replace({c}, '^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{{3000}}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{{3000}}]+$', '', 'g')"
_NUM = "CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"
_ID = "CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"

SCORING_TYPED_SQL = (
    "WITH t AS (SELECT " + _ID.format(t=_T.format(c="id")) + " AS id, "
    + ", ".join(_NUM.format(t=_T.format(c=c)) + f" AS {c}" for c in FEATURES)
    + " FROM trend_scoring) SELECT * FROM t WHERE "
    + " OR ".join(f"{c} IS NOT NULL" for c in FEATURES)
)

# NaN is tested through its text form: DuckDB's Parquet filter pushdown drops isnan().
CLEAN_TRAINING_SQL = "SELECT DISTINCT * FROM trend_train WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND lower(CAST({c} AS VARCHAR)) <> 'nan'" for c in TRAIN_COLUMNS
)

TRAINING_LINES_SQL = "SELECT * FROM trend_train"

PREDICT_DEFAULT_SQL = (
    "WITH t AS (" + SCORING_TYPED_SQL + ") SELECT id, daydiff, "
    + " + ".join([f"{DEFAULT_INTERCEPT}"] + [f"{b} * {c}" for c, b in zip(FEATURES, DEFAULT_COEFFICIENTS)])
    + " AS prediction FROM t WHERE id IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
)

SCORING_LONG_SQL = (
    "WITH t AS (" + SCORING_TYPED_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT id, daydiff, {d} AS day, day{d} AS reads FROM t WHERE id IS NOT NULL AND daydiff IS NOT NULL"
        for d in range(1, 6)
    )
)

SERIES_TEXT_SQL = (
    "WITH t AS (" + SCORING_TYPED_SQL + ") SELECT id, '[' || "
    + " || ',' || ".join(f"coalesce(CAST(max(day{d}) AS VARCHAR), 'null')" for d in range(1, 6))
    + " || ']' AS real_scores, coalesce(string_agg(CAST(daydiff AS VARCHAR), ',' ORDER BY daydiff), '') AS horizons"
    + " FROM t WHERE id IS NOT NULL GROUP BY id"
)
