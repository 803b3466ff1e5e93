"""Landing files ingested once each as they arrive.

The stream source is either the landing folder itself, where delivered files
arrive as they are (the stream names them, and each micro-batch reads its files
in splits), or a folder of stored lines (``source_file, line_no,
raw``), one data file per delivery. The
file source's checkpoint records which files each micro-batch consumed, so a
restarted stream resumes with the first unfinished file and never reads a
finished one again. A micro-batch holds whole files, so it is parsed as a
batch with the file headers it contains; its typed rows are written under the
batch id (a replayed batch overwrites its own folder, never appends twice)
and its bad lines go to the quarantine folder the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from examlake.schema import LANDING_NAMES
from examlake.sources import landing
from examlake.sources.files import as_glob
from examlake.streaming.sinks import BATCH, read_batches, write_batch

LINE_SCHEMA = "source_file string, line_no int, raw binary"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
BATCH_BYTES = 1 << 30


def landing_stream(spark: SparkSession, arrivals: str, files_per_batch: int = 1) -> DataFrame:
    """Stored landing lines arriving as files under ``arrivals``."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)


def delivered_file_stream(spark: SparkSession, landing_uri: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Names (``path``) of the delivered files arriving under ``landing_uri``; their content is read later.

    A micro-batch takes the oldest unfinished files up to about ``batch_bytes``, and one file at
    least, so the number of batches follows the amount of data and not the number of files.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", batch_bytes)
        .load(landing_uri)
        .select("path")
    )


def start_incremental_ingest(
    lines: DataFrame,
    manifest: DataFrame,
    target_root: str,
    quarantine_root: str,
    checkpoint: str,
    files_root: str | None = None,
) -> StreamingQuery:
    """Start the ingest; ``lines`` streams stored lines, or file names when ``files_root`` names their root."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        if files_root is not None:
            paths = [as_glob(row.path) for row in batch.select("path").collect()]
            if not paths:
                return
            batch = landing.lines_from_files(batch.sparkSession, paths, manifest, files_root)
        write_batch(landing.typed_candidates(batch, manifest), target_root, batch_id)
        write_batch(landing.quarantined_lines(batch, manifest), quarantine_root, batch_id)

    return (
        lines.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested(spark: SparkSession, target_root: str) -> DataFrame:
    """Everything ingested so far, in the typed landing layout."""
    batches = read_batches(spark, target_root)
    if batches is None:
        raise RuntimeError(f"no batch has completed under {target_root}")
    return batches.drop(BATCH).select(*LANDING_NAMES, "source_file", "line_no")
