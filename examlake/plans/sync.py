"""Keep the candidate table in step with the files of the landing zone.

Each run compares the files that lie in the zone with those of the last run, by a
signature of their content and their announced encoding. Only new and changed files are
converted; their rows go to the run's own part of the dataset. A small table says for each
present file which run's rows count, so rows of replaced and withdrawn files drop out
when it is written, in one step. A run that finds no change writes nothing, and a run that
stopped is overwritten by the next. Rows that no longer count stay in storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.joins import dimension
from examlake.plans.refresh import Journal
from examlake.schema import LANDING_NAMES
from examlake.sources import landing
from examlake.sources.files import as_glob, read_parquet, write_parquet
from examlake.sources.lake import Lake

SYNCED = "synced_candidates"
_STATE = "source_file string, signature string, converted_in int"


def stored_file_signatures(lines: DataFrame) -> DataFrame:
    """``source_file, signature`` of files given as stored lines; the order of rows does not matter."""
    digest = F.sum(F.xxhash64("line_no", "raw").cast("decimal(38,0)"))
    return lines.groupBy("source_file").agg(F.concat_ws(":", F.count("*"), digest).alias("signature"))


def sync_files(
    spark: SparkSession,
    lake: Lake,
    files: DataFrame,
    manifest: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Bring the dataset in step with ``files`` (``source_file, signature``); returns it read back.

    ``read_lines`` takes the files to convert (the rows of ``files``) and returns their
    stored lines. The result has the typed landing columns, ``source_file``,
    ``line_no`` and ``converted_in``, the number of the run that converted the row.
    Lines that cannot be read cleanly are listed in the run's quarantine.
    """
    store = Lake(lake.landing, lake.uri("processing", SYNCED), lake.consumer)
    journal = Journal(spark, store)
    last = max(map(int, journal.finished), default=0)
    states, rows = store.uri("processing", "files"), store.uri("processing", "rows")
    old = read_parquet(spark, f"{states}/{last}") if last else spark.createDataFrame([], _STATE)

    encodings = dimension(manifest.select("source_file", "encoding"))
    signature = F.concat_ws(" ", "signature", F.coalesce("encoding", F.lit("UTF-8")))
    present = files.join(encodings, "source_file", "left").withColumn("signature", signature).drop("encoding")
    state = present.join(old, ["source_file", "signature"], "left").checkpoint()
    changed = state.where(F.col("converted_in").isNull())
    withdrawn = old.join(state, "source_file", "left_anti")
    if last and changed.isEmpty() and withdrawn.isEmpty():
        return _counting_rows(spark, rows, old)

    run = last + 1
    parsed = landing.parsed_lines(read_lines(changed), manifest)
    write_parquet(parsed.select(*LANDING_NAMES, "source_file", "line_no"), f"{rows}/converted_in={run}")
    bad = landing.quarantined_lines(read_lines(changed), manifest)
    write_parquet(bad, store.uri("processing", f"quarantine/{run}"))
    number = F.coalesce("converted_in", F.lit(run)).alias("converted_in")
    write_parquet(state.select("source_file", "signature", number), f"{states}/{run}")
    journal.record(str(run))
    return _counting_rows(spark, rows, read_parquet(spark, f"{states}/{run}"))


def _counting_rows(spark: SparkSession, rows: str, state: DataFrame) -> DataFrame:
    keys = ["source_file", "converted_in"]
    found = read_parquet(spark, rows).join(dimension(state.select(*keys)), keys, "left_semi")
    return found.select(*LANDING_NAMES, "source_file", "line_no", "converted_in")


def sync_stored_lines(spark: SparkSession, lake: Lake, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Sync with files given as stored lines."""
    return sync_files(
        spark, lake, stored_file_signatures(lines), manifest,
        lambda files: lines.join(dimension(files.select("source_file")), "source_file", "left_semi"),
    )


def sync_landing_zone(spark: SparkSession, lake: Lake, manifest: DataFrame) -> DataFrame:
    """Sync with the files in the lake's landing zone; only changed files are opened."""
    zone = lake.zone("landing")
    files = landing.delivered_files(spark, zone)
    signature = F.concat_ws(":", "length", F.unix_micros("modified")).alias("signature")

    def read_lines(changed: DataFrame) -> DataFrame:
        paths = [as_glob(row.path) for row in changed.select("path").collect()]
        if not paths:
            return spark.createDataFrame([], "source_file string, line_no int, raw binary, charset string")
        return landing.lines_from_files(spark, paths, manifest, zone)

    return sync_files(spark, lake, files.select("source_file", "path", signature), manifest, read_lines)
