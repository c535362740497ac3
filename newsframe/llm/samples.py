"""Held-out folds and bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of one text that a model is fitted on at most: a stretch from anywhere in a longer one. All texts are scored whole.
LONGEST_SAMPLE_TEXT = 100_000


def held_out(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a document belongs to the fold kept from training; a null key does not."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, rows: int, text: str = "text", key: str = "doc_id", labels: DataFrame | None = None) -> tuple[pa.Array, list]:
    """Texts and labels of at most ``rows`` documents, as many from each label as there are or fit.

    Each label gives the documents whose keys have the smallest hashes, so the same table gives
    the same sample and no label is missed, unless there are more labels than ``rows``; then the
    smallest are. Rows far above a label's part are dropped before any are ranked, so a frequent
    label's rows never meet in one place. Only this bounded sample reaches the driver.
    ``labels`` (``key``, ``label``) holds the labels if ``docs`` does not; only keys are joined
    with it, and texts are fetched for the chosen documents alone.
    """
    kept = docs.where(F.col(text).isNotNull() & F.col(key).isNotNull())
    known = kept.select(key, label) if labels is None else kept.select(key).join(labels.select(key, label), key)
    place = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(7)), 32) / float(1 << 32)
    sizes = known.groupBy(label).agg(F.count("*").alias("_n"), F.min(place).alias("_least")).orderBy(F.desc("_n"), label).limit(rows).collect()
    quota = max(1, rows // max(1, len(sizes)))
    # A little over the quota, as the number that a hash picks varies by about its square root.
    aim = quota + 4 * quota**0.5 + 10
    shares = docs.sparkSession.createDataFrame([(r[label], max(r["_least"], aim / r["_n"])) for r in sizes], f"_label {known.schema[label].dataType.simpleString()}, _share double")
    picked = known.join(F.broadcast(shares), F.col(label) == F.col("_label")).where(place <= F.col("_share")).select(key, label).distinct()
    first = Window.partitionBy(label).orderBy(place, key)
    chosen = picked.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= quota).select(key, label)
    spare = F.greatest(F.length(text) - LONGEST_SAMPLE_TEXT, F.lit(0))
    stretch = F.substring(text, (F.pmod(F.xxhash64(key), spare + 1) + 1).cast("int"), F.lit(LONGEST_SAMPLE_TEXT)).alias(text)
    texts = kept if labels is None else kept.drop(label)
    joined = texts.join(F.broadcast(chosen), [key, label] if labels is None else key).select(key, stretch, label)
    table = joined.distinct().orderBy(key, label, text).limit(rows).toArrow()
    return table.column(text).combine_chunks(), table.column(label).to_pylist()
