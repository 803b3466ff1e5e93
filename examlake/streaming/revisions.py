"""Score revisions applied to current records as the revision feed streams in.

Messages are joined (stream to static) with the current records to keep only
those that apply: a known registration and a revision time after the record's
load time. A streaming aggregate then keeps, per registration and area, the
greatest (revised_at, revision_id) message. The greatest is the same whatever
order messages arrive in and however often one is re-sent, so late and
duplicate messages need no special path, and the checkpointed state makes a
restart resume without applying anything twice.

Each micro-batch writes the full set of winners under its batch id; the
revised records are the current records with the newest winners applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.operators import revisions
from examlake.schema import REVISION_AREAS, SCORE_COLUMN
from examlake.streaming.sinks import read_snapshot, write_batch

ID = "NU_INSCRICAO"


def winning_revision_stream(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Per registration and area, the winning applying message so far (a streaming aggregate)."""
    loaded = current.select(ID, F.col("loaded_at").alias("_loaded_at"))
    return (
        revisions.messages(feed)
        .where(F.col("area").isin(*REVISION_AREAS))
        .join(loaded, ID)
        .where(F.col("revised_at") > F.col("_loaded_at"))
        .groupBy(ID, "area")
        .agg(F.max(F.struct("revised_at", "revision_id", F.col("NU_NOTA_NOVA").alias("score"))).alias("w"))
    )


def start_revision_upsert(feed: DataFrame, current: DataFrame, winners_root: str, checkpoint: str) -> StreamingQuery:
    return (
        winning_revision_stream(feed, current)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, winners_root, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def revised_records(spark: SparkSession, current: DataFrame, winners_root: str) -> DataFrame:
    """Current records' five scores with the newest winners applied, and the number of areas revised."""
    winners = read_snapshot(spark, winners_root)
    if winners is None:
        raise RuntimeError(f"no batch has completed under {winners_root}")
    wide = winners.groupBy(ID).agg(
        *[F.max(F.when(F.col("area") == a, F.col("w"))).alias(f"_w_{a}") for a in REVISION_AREAS]
    )
    joined = current.select(ID, *SCORE_COLUMN.values()).join(wide, ID, "left")
    return joined.select(
        ID,
        *[
            F.when(F.col(f"_w_{a}").isNotNull(), F.col(f"_w_{a}.score")).otherwise(F.col(c)).alias(c)
            for a, c in SCORE_COLUMN.items()
        ],
        sum(F.col(f"_w_{a}").isNotNull().cast("int") for a in REVISION_AREAS).alias("applied_areas"),
    )


def stream_revision_upsert(feed: DataFrame, current: DataFrame, winners_root: str, checkpoint: str) -> DataFrame:
    """Run the stream over everything available now and return the revised records."""
    start_revision_upsert(feed, current, winners_root, checkpoint).awaitTermination()
    return revised_records(feed.sparkSession, current, winners_root)
