"""Approximate counts and samples that stay mergeable across tasks.

Sketch-based aggregates (HyperLogLog++ for distinct counts) are partial
aggregates like any other: each task builds a small sketch and only sketches
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID = "NU_INSCRICAO"


def distinct_registrations(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL ids per cleaned state and year (relative error ``rsd``)."""
    return (
        records.where(F.col("SG_UF_PROVA").isNotNull())
        .groupBy(F.upper(F.trim("SG_UF_PROVA")).alias("state"), "NU_ANO")
        .agg(F.approx_count_distinct(ID, rsd).cast("double").alias("approx_distinct"))
    )


def heavy_municipalities(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Test municipalities holding at least ``share`` of all rows, with their row counts.

    Counts are exact: an aggregate per code (partial per task) is as cheap as
    a frequency sketch when codes number in the thousands, and the total row
    count is a scalar subquery rather than a join.
    """
    total = records.select(F.count("*")).scalar()
    return (
        records.where(F.col("CO_MUNICIPIO_PROVA").isNotNull())
        .groupBy("CO_MUNICIPIO_PROVA")
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") >= F.lit(share) * total)
        .select("CO_MUNICIPIO_PROVA", F.col("_rows").cast("double").alias("approx_rows"))
    )


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the key and seed, not on partitioning or row
    order, so reruns and retried tasks keep exactly the same rows.
    """
    bits = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(bits)) / F.lit(float(bits))
    return df.where(u < fraction)


def stratified_sample(current: DataFrame, fraction: float = 0.01, seed: int = 20240601) -> DataFrame:
    """A ``fraction`` sample of current records within each cleaned state; NULL states left out."""
    with_state = current.where(F.col("SG_UF_PROVA").isNotNull()).select(
        ID, F.upper(F.trim("SG_UF_PROVA")).alias("state"), "NU_NOTA_MT"
    )
    return bernoulli_sample(with_state, ID, fraction, seed)
