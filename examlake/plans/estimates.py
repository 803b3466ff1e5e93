"""Approximate counts, heavy hitters and samples over the candidate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.operators import sketches
from examlake.operators.records import current_records
from examlake.sources.tables import read_table


def distinct_candidates_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct registrations per state and year."""
    return sketches.distinct_registrations(read_table(spark, data_dir, "exam_records"))


def heavy_municipalities_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test municipalities holding at least one percent of all rows."""
    return sketches.heavy_municipalities(read_table(spark, data_dir, "exam_records"))


def stratified_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded one-percent sample of current records within each state."""
    return sketches.stratified_sample(current_records(read_table(spark, data_dir, "exam_records")))


HEAVY_MUNICIPALITIES_SQL = """
SELECT CO_MUNICIPIO_PROVA, CAST(count(*) AS DOUBLE) AS approx_rows
FROM exam_records WHERE CO_MUNICIPIO_PROVA IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM exam_records)
"""
