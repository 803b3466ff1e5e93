"""Intermediate results stored in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from examlake.sources.lake import shared_dir

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and store it, so that a lost executor costs no earlier step.

    The shuffle files that led to it are removed where Spark allows it: nothing reads them
    again, and at scale they would fill the executors' disks.
    """
    shared_dir(df.sparkSession)
    return _without_old_shuffles(df, df.checkpoint)


def stored_table(df: DataFrame) -> DataFrame:
    """The same as a Parquet table in the shared folder.

    A table is smaller than a checkpoint, and Spark then removes all shuffle files behind it. Columns need types that Parquet has.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    _without_old_shuffles(df, lambda: df.write.parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _without_old_shuffles(df: DataFrame, run: Callable):
    conf = df.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES)
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        return run()
    finally:
        conf.set(_REMOVE_SHUFFLES, before)
