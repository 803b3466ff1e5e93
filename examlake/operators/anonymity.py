"""Coarsen personal traits until nobody stands out."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.joins import small_side


def coarsened(df: DataFrame, fixed: Sequence[str], traits: Sequence[str], k: int = 5) -> DataFrame:
    """Rows of ``df`` whose group by ``fixed`` and ``traits`` has at least ``k`` rows, after blanking traits.

    Groups that are large enough stay as they are. The rest lose the first
    trait and are grouped again among themselves, then the second, and so on.
    Rows still left at the end are dropped, since they would single people out.
    NULL equals NULL. All decisions are made on the counted groups; the rows
    are then joined to their group's decision.
    """
    keys = [*fixed, *traits]
    groups = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    blanked = F.when(F.col("_n") >= k, 0)
    groups = groups.withColumn("_blanked", blanked)
    for lost in range(1, len(traits) + 1):
        left = F.col("_blanked").isNull()
        alike = Window.partitionBy(*fixed, *traits[lost:], left)
        size = F.sum("_n").over(alike)
        groups = groups.withColumn("_blanked", F.when(left & (size >= k), lost).otherwise(F.col("_blanked")))
    kept = small_side(groups.where(F.col("_blanked").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in keys], "_blanked"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    shown = {c: F.when(F.col("_blanked") <= i, F.col(c)).alias(c) for i, c in enumerate(traits)}
    return df.join(kept, same).select(*[shown.get(c, F.col(c)) for c in df.columns])
