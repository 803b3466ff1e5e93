"""Idempotent micro-batch sinks.

``foreachBatch`` may run a micro-batch again after a failure. These sinks
write each batch's output under its batch id, overwriting only that batch's
folder, so a replay replaces rather than duplicates what the first attempt
wrote. Readers take every batch folder (appends) or the newest one
(snapshots).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All batch folders below ``root`` with their ``batch_id``; None when nothing was written yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(f"{schema}, {BATCH} bigint")
        return reader.option("basePath", root).parquet(f"{root.rstrip('/')}/{BATCH}=*")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest batch folder (below ``before`` when given), without the batch column."""
    batches = read_batches(spark, root)
    if batches is None:
        return None
    if before is not None:
        batches = batches.where(F.col(BATCH) < before)
    newest = batches.select(F.max(BATCH)).scalar()
    return batches.where(F.col(BATCH) == newest).drop(BATCH)
