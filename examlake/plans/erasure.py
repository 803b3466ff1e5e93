"""Erase candidates on request from stored records and from everything published.

Records and revisions are stored in parts by a hash of the registration, each part in
one file with a Bloom filter on the registration. The hash names the parts that a request can
touch, so an erasure reads those alone and replaces only the files that really hold a requested registration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.joins import dimension
from examlake.plans.refresh import release_records
from examlake.sources.files import read_parquet
from examlake.sources.lake import Lake, shared_dir

RECORDS = "records_by_registration"
REVISIONS = "revisions_by_registration"
KEY = "NU_INSCRICAO"
PART = "registration_part"
PARTS = 64


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(parts)).cast("int")


def _write_parts(df: DataFrame, uri: str) -> None:
    writer = df.repartition(PART).write.mode("overwrite").partitionBy(PART)
    writer.options(**{"partitionOverwriteMode": "dynamic", f"parquet.bloom.filter.enabled#{KEY}": "true"}).parquet(uri)


def store_by_registration(lake: Lake, name: str, df: DataFrame, parts: int = PARTS) -> None:
    """Store a table that holds registrations; choose ``parts`` so that one part fits well in a file."""
    _write_parts(df.withColumn(PART, _part(parts)), lake.uri("processing", name))


def find_candidate(spark: SparkSession, lake: Lake, name: str, registration: int, parts: int = PARTS) -> DataFrame:
    """All stored rows of one registration; one part is opened, and in it the row groups that may hold it."""
    part = spark.range(1).select(F.lit(registration).cast("long").alias(KEY)).select(_part(parts)).first()[0]
    rows = read_parquet(spark, lake.uri("processing", name))
    return rows.where((F.col(PART) == part) & (F.col(KEY) == registration)).drop(PART)


def _erase(spark: SparkSession, uri: str, requests: DataFrame, parts: int) -> DataFrame:
    """Remove the rows of ``requests`` from a stored table; returns how many each one had."""
    stored = read_parquet(spark, uri)
    keys = dimension(requests)
    touched = [row[0] for row in requests.select(_part(parts)).distinct().collect()]
    counts = stored.where(F.col(PART).isin(touched)).join(keys, KEY, "left_semi").groupBy(KEY, PART).count().checkpoint()
    holding = [row[0] for row in counts.select(PART).distinct().collect()]
    if holding:
        # Stored before the write, which replaces the files that it comes from.
        kept = stored.where(F.col(PART).isin(holding)).join(keys, KEY, "left_anti").select(*stored.columns).checkpoint()
        _write_parts(kept, uri)
        left = {row[0] for row in kept.select(PART).distinct().collect()}
        for part in sorted(set(holding) - left):
            kept.drop(PART).limit(0).write.mode("overwrite").parquet(f"{uri}/{PART}={part}")
    return counts.select(KEY, "count")


def erase_candidates(spark: SparkSession, lake: Lake, requests: DataFrame, parts: int = PARTS) -> DataFrame:
    """Erase the registrations of ``requests`` and publish the masked extract and the state profile anew.

    Returns one row per requested registration with ``n_records`` and
    ``n_revisions`` removed. Rows without a registration stay. Both kept releases are replaced, since the
    older one would still show the erased candidates. A stopped erasure is run again.
    """
    shared_dir(spark)
    requests = requests.select(KEY).where(F.col(KEY).isNotNull()).distinct().checkpoint()
    removed = {}
    for name, column in ((RECORDS, "n_records"), (REVISIONS, "n_revisions")):
        removed[column] = _erase(spark, lake.uri("processing", name), requests, parts)
    records = read_parquet(spark, lake.uri("processing", RECORDS)).drop(PART)
    for _ in range(2):
        release_records(spark, lake, records, "after erasure")
    found = requests
    for column, counts in removed.items():
        found = found.join(counts.withColumnRenamed("count", column), KEY, "left")
    return found.select(KEY, *[F.coalesce(column, F.lit(0)).cast("long").alias(column) for column in removed])
