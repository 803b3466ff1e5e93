"""Score revisions after appeals: a change feed applied to current records.

A revision message names a registration, an area (``CN``, ``CH``, ``LC``,
``MT`` or ``REDACAO``, possibly lower-case or padded) and a new score; a NULL
score annuls it. Messages may be re-sent whole (same ``revision_id``), arrive
out of time order, or predate the record they would change.

A revision applies when its registration has a current record and it took
effect after that record was loaded. Per registration and area the applying
revision with the greatest ``revised_at`` wins, ties to the greatest
``revision_id``. Taking the greatest is idempotent and order-free, so
re-sent and late messages need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.schema import REVISION_AREAS, SCORE_COLUMN

ID = "NU_INSCRICAO"


def normalised_area(col: str = "SG_AREA") -> Column:
    return F.upper(F.trim(F.col(col)))


def messages(revisions: DataFrame) -> DataFrame:
    """Revision messages with the area normalised, reason text dropped."""
    return revisions.select(
        "revision_id", ID, normalised_area().alias("area"), "NU_NOTA_NOVA", "revised_at"
    )


def _winner() -> Column:
    return F.struct(
        F.col("revised_at").alias("revised_at"),
        F.col("revision_id").alias("revision_id"),
        F.col("NU_NOTA_NOVA").alias("score"),
    )


def latest_revision_per_key(revisions: DataFrame) -> DataFrame:
    """Per registration and area: the latest message and the number of distinct messages."""
    return (
        messages(revisions)
        .groupBy(ID, "area")
        .agg(F.max(_winner()).alias("w"), F.count_distinct("revision_id").alias("n_revisions"))
        .select(
            ID,
            "area",
            F.col("w.revision_id").alias("revision_id"),
            F.col("w.score").alias("NU_NOTA_NOVA"),
            F.col("w.revised_at").alias("revised_at"),
            "n_revisions",
        )
    )


def applying_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Messages for a current record that took effect after it was loaded, one row per message."""
    loaded = current.select(ID, F.col("loaded_at").alias("_loaded_at"))
    return (
        messages(revisions)
        .where(F.col("area").isin(*REVISION_AREAS))
        .join(loaded, ID)
        .where(F.col("revised_at") > F.col("_loaded_at"))
        .drop("_loaded_at")
    )


def winning_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per current registration with applying revisions, the winning revision of each area."""
    return applying_revisions(current, revisions).groupBy(ID).agg(
        *[F.max(F.when(F.col("area") == a, _winner())).alias(f"_w_{a}") for a in REVISION_AREAS]
    )


def apply_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current records with winning revisions applied and ``applied_areas`` (0 to 5) appended.

    A winning revision sets its area's score, NULL included; areas without
    one keep their score. Re-applying the same feed gives the same result.
    """
    winners = winning_revisions(current, revisions)
    joined = current.join(winners, ID, "left")
    replaced = {
        col: F.when(F.col(f"_w_{a}").isNotNull(), F.col(f"_w_{a}.score")).otherwise(F.col(col)).alias(col)
        for a, col in SCORE_COLUMN.items()
    }
    applied = sum(F.col(f"_w_{a}").isNotNull().cast("int") for a in REVISION_AREAS).alias("applied_areas")
    return joined.select(*[replaced.get(c, F.col(c)) for c in current.columns], applied)


def revised_scores(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Id, the five scores after revision and the number of areas revised."""
    return apply_revisions(current, revisions).select(ID, *SCORE_COLUMN.values(), "applied_areas")


def rejected_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Counts of messages that cannot apply: ``unknown_registration``, ``stale``, ``unknown_area``."""
    loaded = current.select(ID, F.col("loaded_at").alias("_loaded_at"))
    reason = (
        F.when(~F.col("area").isin(*REVISION_AREAS), "unknown_area")
        .when(F.col("_loaded_at").isNull(), "unknown_registration")
        .when(F.col("revised_at") <= F.col("_loaded_at"), "stale")
    )
    return (
        messages(revisions)
        .dropDuplicates(["revision_id"])
        .join(loaded, ID, "left")
        .select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count("*").alias("n_messages"))
    )


def score_history(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Validity-dated versions of each revised score.

    For each current record and area with an applying revision: version 1 is
    the stored score from ``loaded_at``; each applying message, by
    ``revised_at`` then ``revision_id``, opens the next version and closes the
    one before. Re-sent messages count once.
    """
    applying = applying_revisions(current, revisions).dropDuplicates(["revision_id"])
    revised_keys = applying.select(ID, "area").distinct()
    stored = current.select(
        ID,
        F.col("loaded_at").alias("valid_from"),
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("area"), F.col(c).alias("score")) for a, c in SCORE_COLUMN.items()])
        ).alias("s"),
    ).select(ID, "s.area", "s.score", "valid_from", F.lit(None).cast("bigint").alias("revision_id"))
    base = stored.join(revised_keys, [ID, "area"], "left_semi")
    changes = applying.select(
        ID, "area", F.col("NU_NOTA_NOVA").alias("score"), F.col("revised_at").alias("valid_from"), "revision_id"
    )
    w = Window.partitionBy(ID, "area").orderBy(F.col("valid_from"), F.col("revision_id").asc_nulls_first())
    return (
        base.unionByName(changes)
        .select(
            ID,
            "area",
            F.row_number().over(w).alias("version"),
            "score",
            "valid_from",
            F.lead("valid_from").over(w).alias("valid_to"),
            F.lead("area").over(w).isNull().alias("is_current"),
        )
    )
