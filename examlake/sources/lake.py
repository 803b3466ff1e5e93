"""Lake zones and shared working folders.

A lake has three zones, each a root URI on any Hadoop file system
(``file://``, ``s3a://``, ``abfss://`` ...): landing holds delivered files,
processing holds typed and intermediate datasets, consumer holds published
datasets. Jobs address a dataset as ``lake.uri(zone, name)`` and never build
paths themselves.

Scratch space for jobs that write comes from the shared folder the cluster
names in ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

ZONES = ("landing", "processing", "consumer")


@dataclass(frozen=True)
class Lake:
    """Root URIs of the three zones."""

    landing: str
    processing: str
    consumer: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """A lake whose zones are sibling folders below one root."""
        root = root.rstrip("/")
        return cls(f"{root}/landing", f"{root}/processing", f"{root}/consumer")

    def zone(self, zone: str) -> str:
        if zone not in ZONES:
            raise ValueError(f"unknown zone {zone!r}; expected one of {ZONES}")
        return getattr(self, zone).rstrip("/")

    def uri(self, zone: str, name: str) -> str:
        """URI of dataset ``name`` in ``zone``; names may hold sub-folders."""
        return f"{self.zone(zone)}/{name.strip('/')}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible folder named by ``spark.checkpoint.dir``.

    A local-mode session without one (a test, a laptop run) gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="examlake-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir().rstrip("/")


def scratch_lake(spark: SparkSession, purpose: str) -> Lake:
    """A fresh lake below the shared folder, one per call.

    The folder is kept after the call, because the DataFrames a job returns
    are lazy and read from it.
    """
    return Lake.under(f"{shared_dir(spark)}/examlake/{purpose}-{uuid.uuid4().hex[:12]}")
