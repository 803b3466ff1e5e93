"""Aggregate expressions for statistics that must not fail on degenerate groups.

Spark's ``corr`` divides by zero (an error under ANSI mode) when a group has
one row or no variance; these return NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Aggregate pair count and Pearson correlation over rows where both are non-NULL.

    The correlation is NULL when there are fewer than two pairs or either
    side has zero variance.
    """
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    n = F.count(xb)
    sx, sy = F.stddev_samp(xb), F.stddev_samp(yb)
    corr = F.when((n >= 2) & (sx > 0) & (sy > 0), F.covar_samp(xb, yb) / (sx * sy))
    return n, corr
