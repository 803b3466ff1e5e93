"""Versions of candidate records: re-deliveries, current versions, conflicts, late loads.

A registration may be delivered more than once: exact re-deliveries repeat a
row, corrected re-deliveries carry later load times and changed values. The
current record of a registration is its latest delivered version.

``latest_per_key`` ranks versions with ``row_number`` over the key. Spark
plans the ``rank = 1`` filter with a partial group limit before the shuffle,
so each map task sends at most one row per key: a registration delivered a
million times costs one row per task in the shuffle, not a million.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID = "NU_INSCRICAO"


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL key: the first by ``order`` (give descending columns for latest)."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    not_null = F.lit(True)
    for k in ks:
        not_null = not_null & F.col(k).isNotNull()
    w = Window.partitionBy(*ks).orderBy(*order)
    return (
        df.where(not_null)
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_records(records: DataFrame, whole_row_tie_break: bool = False) -> DataFrame:
    """Latest delivered version of each registration: greatest load time, then greatest file name.

    Rows with a NULL id are dropped. Versions still tied should be identical
    re-deliveries. With ``whole_row_tie_break`` a hash of the whole row
    decides between tied rows that differ, so a recomputed partition keeps
    the same row; it costs reading every column, so jobs that project a few
    columns leave it off and keep their pruned scans.
    """
    order = [F.col("loaded_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
    if whole_row_tie_break:
        order.append(F.xxhash64(*records.columns).desc())
    return latest_per_key(records, ID, order)


def exact_duplicates_removed(records: DataFrame) -> DataFrame:
    """One row per distinct full row; NULL equals NULL, text compared exactly.

    ``distinct`` aggregates map-side first, so repeated rows collapse before
    the shuffle.
    """
    return records.distinct()


def registration_conflicts(records: DataFrame) -> DataFrame:
    """Registrations delivered in two or more differing versions.

    ``n_rows`` counts rows (repeats included), ``n_versions`` distinct full
    rows; first and last load times span all rows. Versions are collapsed by
    an aggregate over all columns (partial per task), then counted per id.
    """
    versions = (
        records.where(F.col(ID).isNotNull())
        .groupBy(*records.columns)
        .agg(F.count("*").alias("_rows"))
    )
    return (
        versions.groupBy(ID)
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_versions") >= 2)
    )


def load_deadline(year: Column) -> Column:
    """1 April, 00:00 UTC, of the year after the exam year."""
    return F.make_timestamp(year + 1, F.lit(4), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def late_arrivals(records: DataFrame) -> DataFrame:
    """Per exam year and file, rows loaded on or after the year's deadline, with first and last load."""
    return (
        records.where(F.col("loaded_at") >= load_deadline(F.col("NU_ANO")))
        .groupBy("NU_ANO", "source_file")
        .agg(
            F.count("*").alias("n_late"),
            F.min("loaded_at").alias("first_late_at"),
            F.max("loaded_at").alias("last_late_at"),
        )
    )


def merge_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a new delivery into records by registration, the latest version winning.

    Both inputs carry the same columns including ``loaded_at`` (NULL ranks
    lowest) and ``source_file`` (the tie-break). Rows with a NULL id drop out.
    """
    both = current.unionByName(delivery)
    return latest_per_key(
        both,
        ID,
        [
            F.col("loaded_at").desc_nulls_last(),
            F.col("source_file").desc_nulls_last(),
            F.xxhash64(*both.columns).desc(),
        ],
    )


def delivery_file_summary(records: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct registrations, rows still current, and its load window.

    A row is current when no version of its registration was loaded later (or
    at the same time from a later file); copies of the current version all
    count. A file whose rows are mostly superseded was largely corrected by
    later deliveries. The latest (load time, file) per registration is a
    partial aggregate, so a registration delivered very often costs one row
    per task before the shuffle; joining it back flags the current rows, and
    adaptive execution splits a skewed join key.
    """
    rows = records.select(ID, "loaded_at", "source_file")
    latest = (
        rows.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(F.max(F.struct(F.col("loaded_at").alias("l"), F.col("source_file").alias("s"))).alias("_latest"))
    )
    flagged = rows.join(latest, ID, "left").withColumn(
        "_current",
        F.when(
            (F.col("loaded_at") == F.col("_latest.l")) & (F.col("source_file") == F.col("_latest.s")), F.lit(1)
        ),
    )
    return flagged.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(ID).alias("n_registrations"),
        F.count("_current").alias("n_current"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
