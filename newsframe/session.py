"""Session-level settings the jobs read: where to checkpoint and where to write outputs.

Jobs never invent a storage location. Checkpoints go to the folder the cluster names in
``spark.checkpoint.dir`` (or, when none is named, a folder in the session's warehouse);
job outputs (reports, exports, saved models, stream state) go
under ``newsframe.work.dir``, falling back to a ``newsframe`` folder beside the
checkpoints. Both must be on storage every executor can reach.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "newsframe.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is configured."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        # No checkpoint folder configured: use the session's warehouse, which is the
        # storage the session already treats as shared.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs, from ``newsframe.work.dir`` or beside the checkpoints."""
    path = spark.conf.get(WORK_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/newsframe"


def run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{run_id()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so lost executors recompute from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
