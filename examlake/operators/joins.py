"""Joins against reference tables.

Reference tables (municipalities, schools, answer keys) are small next to the
candidate records, but nothing guarantees it. ``dimension`` counts a reference
table (at most ``max_rows + 1`` rows are read) and adds a broadcast hint only
when it is within the bound; beyond it the join is left to the planner, which
shuffles both sides on the key (and AQE may still broadcast at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.sources.lake import shared_dir

# Largest reference table broadcast to every task: at a few dozen bytes per
# projected row this stays well under typical executor broadcast limits.
BROADCAST_MAX_ROWS = 200_000


def dimension(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    Project the table to the columns the join needs before calling this, so
    the broadcast carries nothing else.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A derived table (an aggregate, say) stored once, then broadcast if its counted size allows.

    Counting a derived table would run its whole plan once just for the
    check, and the join would run it again. Checkpointing to the shared
    folder computes it once; the count and the join then read the stored
    copy, and the join's lineage stops there.
    """
    shared_dir(df.sparkSession)
    return dimension(df.checkpoint(eager=True), max_rows)
