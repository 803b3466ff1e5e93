"""Bring new deliveries into the candidate records kept in the processing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators import aggregates as agg
from examlake.operators.extracts import masked_extract
from examlake.operators.joins import dimension
from examlake.operators.records import merge_delivery
from examlake.plans.profile import MASKED_EXTRACT, STATE_PROFILE, write_and_publish
from examlake.plans.refresh import Journal
from examlake.schema import LANDING_NAMES
from examlake.sources import landing
from examlake.sources.files import read_parquet, write_parquet
from examlake.sources.lake import Lake, scratch_lake
from examlake.sources.tables import read_table

YEARLY_RECORDS = "exam_records_by_year"


def new_delivery(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Typed landing rows stamped with their file's announced delivery time (NULL when unannounced)."""
    typed = landing.typed_candidates(lines, manifest)
    return typed.join(dimension(landing.delivered_at(manifest)), "source_file", "left").select(
        *LANDING_NAMES, "source_file", F.col("delivered_at").alias("loaded_at")
    )


def append_delivery(
    spark: SparkSession, lake: Lake, lines: DataFrame, manifest: DataFrame, initial: DataFrame
) -> DataFrame:
    """Merge landed files into the lake's merged records; returns them read back.

    The first merge starts from ``initial``, later ones from what the last
    finished merge stored. Files merged before are skipped. Each merge writes a
    version of its own (records, names of merged files, quarantined lines) and
    counts only once complete, so a stopped merge is simply run again.
    """
    store = Lake(lake.landing, lake.uri("processing", "merged_records"), lake.consumer)
    journal = Journal(spark, store)
    version = max(map(int, journal.finished), default=0)
    if version:
        old = read_parquet(spark, store.uri("processing", f"{version}/records"))
        merged = read_parquet(spark, store.uri("processing", f"{version}/files"))
    else:
        old = initial.select(*LANDING_NAMES, "source_file", "loaded_at")
        merged = old.select("source_file").distinct()
    new_lines = lines.join(merged, "source_file", "left_anti")
    folder = store.uri("processing", str(version + 1))
    write_parquet(landing.quarantined_lines(new_lines, manifest), f"{folder}/quarantine")
    write_parquet(merged.union(new_lines.select("source_file")).distinct(), f"{folder}/files")
    write_parquet(merge_delivery(old, new_delivery(new_lines, manifest).select(*old.columns)), f"{folder}/records")
    journal.record(str(version + 1))
    return read_parquet(spark, f"{folder}/records")


def append_new_delivery_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Records merged with the newly landed delivery, latest version per registration winning."""
    names = ("landing_lines", "landing_manifest", "exam_records")
    tables = [read_table(spark, data_dir, name) for name in names]
    return append_delivery(spark, lake or scratch_lake(spark, "append"), *tables)


def reload_year(spark: SparkSession, lake: Lake, year: int, delivery: str) -> DataFrame:
    """Replace one exam year of the yearly records by a complete delivery, then republish the consumer tables.

    ``delivery`` names one ``;``-delimited UTF-8 file of any size (or a folder
    of them) with a header and all columns of the records; Spark reads it in
    splits. Empty fields are NULL. A value that does not fit its column, or a
    row of another year, fails the load before the old year is touched. The
    write replaces only the partition of the delivered year. Returns the state
    profile of the reloaded records; an empty delivery changes nothing.
    """
    uri = lake.uri("processing", YEARLY_RECORDS)
    schema = read_parquet(spark, uri).schema
    reader = spark.read.schema(schema).options(
        header=True, sep=";", escape='"', mode="FAILFAST", enforceSchema=False,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    wrong = F.raise_error(F.concat(F.lit(f"the delivery for {year} holds a row of year "), F.coalesce(F.col("NU_ANO").cast("string"), F.lit("NULL"))))
    rows = reader.csv(delivery).replace("", None)
    checked = rows.withColumn("NU_ANO", F.when(F.col("NU_ANO") == year, F.col("NU_ANO")).otherwise(wrong.cast("int")))
    checked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("NU_ANO").parquet(uri)
    records = spark.read.schema(schema).parquet(uri)
    write_and_publish(spark, lake, masked_extract(records), MASKED_EXTRACT)
    return write_and_publish(spark, lake, agg.state_profile(records), STATE_PROFILE)
