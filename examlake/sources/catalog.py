"""Publishing datasets as named catalog tables.

A published table is an external table over a dataset's folder. Publishing
again drops and recreates the entry, so columns added by a rewrite show up and
no cached file listing of the old content survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` when missing, optionally rooted at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def publish(
    spark: SparkSession,
    uri: str,
    database: str,
    table: str,
    database_location: str | None = None,
) -> DataFrame:
    """Register the Parquet dataset at ``uri`` as ``database.table``.

    Call only after the dataset's write has succeeded. Returns the table read
    by name.
    """
    ensure_database(spark, database, database_location)
    full = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(f"{database}.{table}", path=uri, source="parquet")
    return spark.table(full)


def write_bucketed(
    spark: SparkSession,
    df: DataFrame,
    uri: str,
    database: str,
    table: str,
    keys: tuple[str, ...],
    buckets: int,
    database_location: str | None = None,
) -> DataFrame:
    """Write ``df`` to ``uri`` as a table bucketed and sorted by ``keys``; returns it read by name.

    Joins and aggregations on ``keys`` over the table then reuse its layout
    instead of shuffling it again; only the other side of a join is shuffled
    into the same number of buckets.
    """
    ensure_database(spark, database, database_location)
    full = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    (
        df.write.mode("overwrite")
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", uri)
        .format("parquet")
        .saveAsTable(f"{database}.{table}")
    )
    return spark.table(full)
