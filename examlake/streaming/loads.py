"""Rows loaded per UTC day and state, counted as the load stream arrives.

A streaming aggregate keyed by day and cleaned state: Spark keeps one count
per key in its checkpointed state store, so a restarted stream resumes the
counts without re-reading finished files. No watermark is set, so rows are
never dropped as late; the state holds one row per (day, state), a size that
grows with the calendar, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.streaming.sinks import read_snapshot, write_batch


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_load_counts(records: DataFrame) -> DataFrame:
    """Rows per UTC load day and cleaned state (NULL state kept); works on streams and tables."""
    return records.groupBy(
        utc_day(F.col("loaded_at")).alias("load_day"), F.upper(F.trim("SG_UF_PROVA")).alias("state")
    ).agg(F.count("*").alias("n"))


def start_daily_load_counts(records: DataFrame, target_root: str, checkpoint: str) -> StreamingQuery:
    """Start the counting stream; each micro-batch writes the full current counts under its batch id."""
    return (
        daily_load_counts(records)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, target_root, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_daily_load_counts(records: DataFrame, target_root: str, checkpoint: str) -> DataFrame:
    """Run the stream over everything available now and return the counts it leaves."""
    start_daily_load_counts(records, target_root, checkpoint).awaitTermination()
    return current_counts(records.sparkSession, target_root)


def current_counts(spark: SparkSession, target_root: str) -> DataFrame:
    counts = read_snapshot(spark, target_root)
    if counts is None:
        raise RuntimeError(f"no batch has completed under {target_root}")
    return counts
