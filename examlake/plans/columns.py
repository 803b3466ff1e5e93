"""Single-operator jobs over candidate records: projections, filters, joins, keyed summaries.

These are the building blocks of the profile and extract jobs, exposed one by
one so each can be run and checked over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.masking import cast_string, mask_identifier, substring_slice
from examlake.operators import aggregates as agg
from examlake.operators import extracts
from examlake.operators.joins import dimension
from examlake.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_records")


def parquet_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing-zone candidate dataset as stored: every row and column."""
    return _records(spark, data_dir)


def derive_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id with its text, its characters 5 to 8 and its mask, as three chained columns."""
    return extracts.derive_mask_columns(_records(spark, data_dir).select("NU_INSCRICAO"))


def project_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, mathematics score and state, in that order."""
    return extracts.project_columns(_records(spark, data_dir), "NU_INSCRICAO", "NU_NOTA_MT", "SG_UF_PROVA")


def filter_equals_job(spark: SparkSession, data_dir: str, value: str = "F") -> DataFrame:
    """Records whose sex code equals ``value`` exactly."""
    return extracts.filter_equals(_records(spark, data_dir), "TP_SEXO", value)


def join_inner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with the registry name and state of its test municipality."""
    records = _records(spark, data_dir).select("CO_MUNICIPIO_PROVA", "NU_INSCRICAO", "NU_NOTA_MT")
    registry = dimension(
        read_table(spark, data_dir, "municipalities").select(
            F.col("CO_MUNICIPIO").alias("CO_MUNICIPIO_PROVA"), "NO_MUNICIPIO", "SG_UF"
        )
    )
    return records.join(registry, "CO_MUNICIPIO_PROVA", "inner")


def group_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean essay total per test municipality code, NULL code included."""
    return agg.group_means(_records(spark, data_dir), "CO_MUNICIPIO_PROVA", {"med_redacao": "NU_NOTA_REDACAO"})


def group_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of non-NULL mathematics scores per state, NULL state included."""
    return agg.group_count(_records(spark, data_dir), "SG_UF_PROVA", "NU_NOTA_MT", "count_mt")


def cast_string_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id with its decimal text."""
    return _records(spark, data_dir).select("NU_INSCRICAO", cast_string("NU_INSCRICAO").alias("inscricao_string"))


def substring_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id with characters 5 to 8 of its text."""
    return _records(spark, data_dir).select(
        "NU_INSCRICAO", substring_slice(cast_string("NU_INSCRICAO")).alias("inscricao_menor")
    )


def concat_literals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-site label: state, ``-``, municipality code."""
    return extracts.test_site_label(_records(spark, data_dir))


def mask_identifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id with its mask: five stars, characters 5 to 8, three stars."""
    return _records(spark, data_dir).select(
        "NU_INSCRICAO", mask_identifier("NU_INSCRICAO", 5, 4, "*****", "***").alias("inscricao_oculta")
    )


# Expected results over exam_records and municipalities, in DuckDB SQL.

PARQUET_SCAN_SQL = "SELECT * FROM exam_records"

DERIVE_COLUMNS_SQL = """
SELECT NU_INSCRICAO,
       CAST(NU_INSCRICAO AS VARCHAR) AS inscricao_string,
       substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) AS inscricao_menor,
       '*****' || substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) || '***' AS inscricao_oculta
FROM exam_records
"""

PROJECT_COLUMNS_SQL = "SELECT NU_INSCRICAO, NU_NOTA_MT, SG_UF_PROVA FROM exam_records"

FILTER_EQUALS_SQL = "SELECT * FROM exam_records WHERE TP_SEXO = 'F'"

JOIN_INNER_SQL = """
SELECT r.CO_MUNICIPIO_PROVA, r.NU_INSCRICAO, r.NU_NOTA_MT, m.NO_MUNICIPIO, m.SG_UF
FROM exam_records r JOIN municipalities m ON r.CO_MUNICIPIO_PROVA = m.CO_MUNICIPIO
"""

GROUP_MEAN_SQL = """
SELECT CO_MUNICIPIO_PROVA, avg(NU_NOTA_REDACAO) AS med_redacao
FROM exam_records GROUP BY CO_MUNICIPIO_PROVA
"""

GROUP_COUNT_SQL = """
SELECT SG_UF_PROVA, count(NU_NOTA_MT) AS count_mt FROM exam_records GROUP BY SG_UF_PROVA
"""

CAST_STRING_SQL = """
SELECT NU_INSCRICAO, CAST(NU_INSCRICAO AS VARCHAR) AS inscricao_string FROM exam_records
"""

SUBSTRING_SLICE_SQL = """
SELECT NU_INSCRICAO, substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) AS inscricao_menor FROM exam_records
"""

CONCAT_LITERALS_SQL = """
SELECT NU_INSCRICAO, SG_UF_PROVA, CO_MUNICIPIO_PROVA,
       SG_UF_PROVA || '-' || CAST(CO_MUNICIPIO_PROVA AS VARCHAR) AS local_prova
FROM exam_records
"""

MASK_IDENTIFIER_SQL = """
SELECT NU_INSCRICAO,
       '*****' || substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) || '***' AS inscricao_oculta
FROM exam_records
"""
