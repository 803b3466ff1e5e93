"""The state profile as it stood after each day's loads.

A registration changes the profile only on days when a later version of it is
loaded: that day's last version starts to count and the one before stops. These
changes are summed per day and state and then added up over time, so the work
grows with the records, not with records times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.records import ID, latest_per_key
from examlake.streaming.loads import utc_day
from examlake.streaming.profile import VERSION_FIELDS, delta_totals, profile_from_totals


def version_changes(records: DataFrame) -> DataFrame:
    """Per registration and day with a load, the version that starts to count (sign 1) and the one it replaces (-1)."""
    rows = records.select(ID, "loaded_at", "source_file", *VERSION_FIELDS, utc_day(F.col("loaded_at")).alias("as_of"))
    newest = [F.desc("loaded_at"), F.desc_nulls_last("source_file"), F.xxhash64(*VERSION_FIELDS).desc()]
    versions = latest_per_key(rows, [ID, "as_of"], newest)
    version = F.struct(*VERSION_FIELDS)
    before = F.lag(version).over(Window.partitionBy(ID).orderBy("as_of"))
    changes = F.array(F.struct(F.lit(1).alias("sign"), "v"), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))
    return (
        versions.select("as_of", version.alias("v"), before.alias("before"))
        .select("as_of", F.explode(changes).alias("change"))
        .where(F.col("change.v").isNotNull())
        .select("as_of", "change.sign", "change.v.*")
    )


def state_profile_history(records: DataFrame) -> DataFrame:
    """One profile row per state for every UTC day on which records were loaded.

    Only rows loaded up to that day count, each registration with its latest
    version. States that did not change are listed again. Rows without a load
    time belong to no day and do not count.
    """
    days = records.select(utc_day(F.col("loaded_at")).alias("as_of")).where(F.col("as_of").isNotNull()).distinct()
    per_day = delta_totals(version_changes(records), ("as_of", "SG_UF_PROVA"))
    state = Window.partitionBy("SG_UF_PROVA").orderBy("as_of")
    totals = [
        F.sum(c).over(state).cast(per_day.schema[c].dataType).alias(c)
        for c in per_day.columns
        if c not in ("as_of", "SG_UF_PROVA")
    ]
    # A state's totals hold until the day before its next change; the last ones hold to the end.
    until = F.coalesce(F.date_sub(F.lead("as_of").over(state), 1), days.select(F.max("as_of")).scalar())
    held = per_day.select("SG_UF_PROVA", *totals, "as_of", until.alias("until"))
    profile = profile_from_totals(held, keep=("as_of", "until"))
    listed = profile.withColumn("as_of", F.explode(F.sequence("as_of", "until"))).drop("until")
    return listed.join(days, "as_of", "left_semi")
