"""Ingest jobs: landing files to typed datasets, with their quality reports.

The landing zone's files are given as their stored lines (``landing_lines``)
and the delivery manifest (``landing_manifest``). Conversion writes the typed
candidate dataset, the quarantined lines and the schema it used to the
processing zone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.extracts import masked_extract
from examlake.sources import landing
from examlake.sources.files import copy_checked, read_csv, read_parquet, schema_table, write_parquet
from examlake.sources.lake import Lake, scratch_lake
from examlake.sources.tables import read_table
from examlake.schema import LANDING_NAMES

CANDIDATES = "candidates"
QUARANTINE = "quarantine/landing_lines"
SCHEMAS = "_schemas/candidates"


def _landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "landing_lines"), read_table(spark, data_dir, "landing_manifest")


def ingest(spark: SparkSession, src: str, dst: str, schema=None, **options) -> DataFrame:
    """Convert a directory of ``;``-delimited files with headers to Parquet at ``dst``; returns it read back.

    Every row and column is kept. With ``schema`` the files are read once with
    the declared types; without it types are inferred from all values first.
    Reader options (``encoding``, ``enforceSchema`` ...) pass through.
    """
    write_parquet(read_csv(spark, src, schema=schema, **options), dst)
    return read_parquet(spark, dst)


def convert_landing(spark: SparkSession, lines: DataFrame, manifest: DataFrame, lake: Lake) -> DataFrame:
    """Convert landed files into the typed processing dataset; returns it read back.

    The declared schema types every column; lines that fail it are written to
    the quarantine dataset with their reason, and the schema used is stored
    beside the data. The lines are parsed once and kept (memory, then disk)
    for both writes; a lost block is recomputed from the landing lines.
    """
    parsed = landing.parsed_lines(lines, manifest).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed = parsed.select(*LANDING_NAMES, "source_file", "line_no")
        uri = lake.uri("processing", CANDIDATES)
        write_parquet(typed, uri)
        quarantined = parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "text", "reason")
        write_parquet(quarantined, lake.uri("processing", QUARANTINE))
        write_parquet(schema_table(spark, typed), lake.uri("processing", SCHEMAS))
    finally:
        parsed.unpersist()
    return read_parquet(spark, uri)


def csv_to_parquet_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Landing files converted to the typed candidate dataset, read back from the processing zone."""
    lines, manifest = _landing(spark, data_dir)
    return convert_landing(spark, lines, manifest, lake or scratch_lake(spark, "csv-to-parquet"))


def convert_delivered_files(spark: SparkSession, landing_uri: str, manifest: DataFrame, lake: Lake) -> DataFrame:
    """Convert delivered files found under ``landing_uri`` (paths relative to it name the files)."""
    return convert_landing(spark, landing.lines_from_files(spark, landing_uri, manifest), manifest, lake)


def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every landed file as text fields, mapped by header name."""
    return landing.csv_scan(*_landing(spark, data_dir))


def csv_infer_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of each landing column, inferred from all its values."""
    return landing.infer_schema(spark, landing.csv_scan(*_landing(spark, data_dir)))


def quarantine_bad_lines_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Landing data lines that cannot be read cleanly, with the reason; stored as their own dataset."""
    lake = lake or scratch_lake(spark, "quarantine")
    uri = lake.uri("processing", QUARANTINE)
    write_parquet(landing.quarantined_lines(*_landing(spark, data_dir)), uri)
    return read_parquet(spark, uri).select("source_file", "line_no", "reason")


def manifest_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced files against landed files, with declared and parsed row counts."""
    return landing.manifest_reconciliation(*_landing(spark, data_dir))


def schema_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose header differs from the most common header."""
    return landing.schema_drift(*_landing(spark, data_dir))


def zone_roundtrip_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Landing to processing to consumer: convert, mask, write, and read the consumer dataset back.

    The consumer copy is compared with the rows written before anyone reads it.
    """
    lake = lake or scratch_lake(spark, "zone-roundtrip")
    lines, manifest = _landing(spark, data_dir)
    candidates = convert_landing(spark, lines, manifest, lake)
    return copy_checked(masked_extract(candidates), lake.uri("consumer", "masked_extract"))


def parquet_overwrite_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Replace the processing-zone record dataset whole with the candidate records; read it back."""
    lake = lake or scratch_lake(spark, "overwrite")
    uri = lake.uri("processing", "exam_records")
    write_parquet(read_table(spark, data_dir, "exam_records"), uri)
    return read_parquet(spark, uri)
