"""State-level jobs over the typed candidate table.

Each job reads ``exam_records`` from a folder of tables, computes its summary
and, where the summary is a lake dataset, writes it to its zone (replacing
the old one) and publishes consumer datasets as catalog tables. Every job
returns a DataFrame; jobs that write return their dataset read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.operators import aggregates as agg
from examlake.operators.anonymity import coarsened
from examlake.operators.extracts import masked_extract
from examlake.operators.history import state_profile_history
from examlake.operators.records import current_records
from examlake.sources.catalog import publish
from examlake.sources.files import read_parquet, write_parquet
from examlake.sources.lake import Lake, scratch_lake
from examlake.sources.tables import read_table

CONSUMER_DATABASE = "examlake_consumer"

# Dataset names inside the zones.
UF_AGE = "intermediate/uf_idade"
UF_SEX = "intermediate/uf_sexo"
UF_SCORES = "intermediate/uf_notas"
MASKED_EXTRACT = "masked_extract"
MASKED_EXTRACT_NO_ID = "masked_extract_no_raw_id"
STATE_PROFILE = "state_profile"


def catalog_location(lake: Lake) -> str:
    return lake.uri("consumer", "_catalog")


def write_and_read(spark: SparkSession, df: DataFrame, uri: str) -> DataFrame:
    write_parquet(df, uri)
    return read_parquet(spark, uri)


def write_and_publish(spark: SparkSession, lake: Lake, df: DataFrame, name: str) -> DataFrame:
    """Write a consumer dataset, then (only after success) publish it under its name."""
    uri = lake.uri("consumer", name)
    write_parquet(df, uri)
    return publish(spark, uri, CONSUMER_DATABASE, name, catalog_location(lake))


def state_profile_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Flagship: the per-state profile, written to the consumer zone and published."""
    lake = lake or scratch_lake(spark, "state-profile")
    profile = agg.state_profile(read_table(spark, data_dir, "exam_records"))
    return write_and_publish(spark, lake, profile, STATE_PROFILE)


def state_year_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state profile per exam year over current records (latest version per registration)."""
    return agg.state_year_profile(current_records(read_table(spark, data_dir, "exam_records")))


def state_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state profile as it stood after each day's loads."""
    return state_profile_history(read_table(spark, data_dir, "exam_records"))


def state_age_band_mean_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Mean age-band code per state (NULL state included), stored as ``uf_idade``."""
    lake = lake or scratch_lake(spark, "uf-idade")
    out = agg.state_age_band_mean(read_table(spark, data_dir, "exam_records"))
    return write_and_read(spark, out, lake.uri("processing", UF_AGE))


def state_sex_counts_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Counts of ``M`` and ``F`` per state having both, stored as ``uf_sexo``."""
    lake = lake or scratch_lake(spark, "uf-sexo")
    out = agg.state_sex_counts(read_table(spark, data_dir, "exam_records"))
    return write_and_read(spark, out, lake.uri("processing", UF_SEX))


def state_score_means_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Four mean scores per non-NULL state, stored as ``uf_notas``."""
    lake = lake or scratch_lake(spark, "uf-notas")
    out = agg.state_score_means(read_table(spark, data_dir, "exam_records"))
    return write_and_read(spark, out, lake.uri("processing", UF_SCORES))


def join_multiway_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The state profile rebuilt by joining the three stored summaries on the state."""
    lake = lake or scratch_lake(spark, "join-multiway")
    age = state_age_band_mean_job(spark, data_dir, lake)
    sex = state_sex_counts_job(spark, data_dir, lake)
    scores = state_score_means_job(spark, data_dir, lake)
    return agg.state_profile_from_summaries(age, sex, scores)


def masked_extract_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Id, masked id, mathematics score and state per record, published in the consumer zone."""
    lake = lake or scratch_lake(spark, "masked-extract")
    out = masked_extract(read_table(spark, data_dir, "exam_records"))
    return write_and_publish(spark, lake, out, MASKED_EXTRACT)


def masked_extract_no_raw_id_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The masked extract without the raw id, published in the consumer zone."""
    lake = lake or scratch_lake(spark, "masked-extract-no-id")
    out = masked_extract(read_table(spark, data_dir, "exam_records"), keep_raw_id=False)
    return write_and_publish(spark, lake, out, MASKED_EXTRACT_NO_ID)


def catalog_publish_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The masked extract written to the consumer zone and read back by its catalog name.

    Publishing again after a rewrite replaces the catalog entry, so readers
    by name see the rewritten columns and rows.
    """
    lake = lake or scratch_lake(spark, "catalog-publish")
    out = masked_extract(read_table(spark, data_dir, "exam_records"))
    return write_and_publish(spark, lake, out, "masked_extract_published")


# Traits blanked one after the other where too few candidates share them.
TRAITS = ("CO_MUNICIPIO_PROVA", "TP_FAIXA_ETARIA", "TP_SEXO", "SG_UF_PROVA")


def anonymous_extract_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Mathematics scores with traits that at least five candidates of the year share, published."""
    lake = lake or scratch_lake(spark, "anonymous-extract")
    current = current_records(read_table(spark, data_dir, "exam_records"), whole_row_tie_break=True)
    rows = current.select("NU_ANO", "SG_UF_PROVA", "CO_MUNICIPIO_PROVA", "TP_FAIXA_ETARIA", "TP_SEXO", "NU_NOTA_MT")
    return write_and_publish(spark, lake, coarsened(rows, ("NU_ANO",), TRAITS), "anonymous_extract")


# Expected results over the table exam_records, in DuckDB SQL.

STATE_PROFILE_SQL = """
SELECT SG_UF_PROVA,
       avg(TP_FAIXA_ETARIA) AS med_nu_idade,
       count(*) FILTER (WHERE TP_SEXO = 'M') AS count_m,
       count(*) FILTER (WHERE TP_SEXO = 'F') AS count_f,
       avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn,
       avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc
FROM exam_records
WHERE SG_UF_PROVA IS NOT NULL
GROUP BY SG_UF_PROVA
HAVING count(*) FILTER (WHERE TP_SEXO = 'M') > 0 AND count(*) FILTER (WHERE TP_SEXO = 'F') > 0
"""

STATE_AGE_BAND_MEAN_SQL = """
SELECT SG_UF_PROVA, avg(TP_FAIXA_ETARIA) AS med_nu_idade
FROM exam_records GROUP BY SG_UF_PROVA
"""

STATE_SEX_COUNTS_SQL = """
SELECT SG_UF_PROVA,
       count(*) FILTER (WHERE TP_SEXO = 'M') AS count_m,
       count(*) FILTER (WHERE TP_SEXO = 'F') AS count_f
FROM exam_records WHERE SG_UF_PROVA IS NOT NULL
GROUP BY SG_UF_PROVA
HAVING count(*) FILTER (WHERE TP_SEXO = 'M') > 0 AND count(*) FILTER (WHERE TP_SEXO = 'F') > 0
"""

STATE_SCORE_MEANS_SQL = """
SELECT SG_UF_PROVA,
       avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn,
       avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc
FROM exam_records WHERE SG_UF_PROVA IS NOT NULL GROUP BY SG_UF_PROVA
"""

MASKED_EXTRACT_SQL = """
SELECT NU_INSCRICAO,
       '*****' || substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) || '***' AS inscricao_oculta,
       NU_NOTA_MT, SG_UF_PROVA
FROM exam_records
"""

MASKED_EXTRACT_NO_RAW_ID_SQL = """
SELECT '*****' || substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) || '***' AS inscricao_oculta,
       NU_NOTA_MT, SG_UF_PROVA
FROM exam_records
"""

STATE_YEAR_PROFILE_SQL = """
WITH current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY NU_INSCRICAO ORDER BY loaded_at DESC, source_file DESC) AS _rn
    FROM exam_records WHERE NU_INSCRICAO IS NOT NULL)
  WHERE _rn = 1)
SELECT SG_UF_PROVA, NU_ANO,
       avg(TP_FAIXA_ETARIA) AS med_nu_idade,
       count(*) FILTER (WHERE TP_SEXO = 'M') AS count_m,
       count(*) FILTER (WHERE TP_SEXO = 'F') AS count_f,
       avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn,
       avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc
FROM current
WHERE SG_UF_PROVA IS NOT NULL
GROUP BY SG_UF_PROVA, NU_ANO
HAVING count(*) FILTER (WHERE TP_SEXO = 'M') > 0 AND count(*) FILTER (WHERE TP_SEXO = 'F') > 0
"""

STATE_PROFILE_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS as_of FROM exam_records),
version AS (
  SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS since,
         CAST(lead(loaded_at) OVER w AT TIME ZONE 'UTC' AS DATE) AS replaced
  FROM exam_records WHERE NU_INSCRICAO IS NOT NULL
  WINDOW w AS (PARTITION BY NU_INSCRICAO ORDER BY loaded_at, source_file))
SELECT as_of, SG_UF_PROVA, avg(TP_FAIXA_ETARIA) AS med_nu_idade,
       count(*) FILTER (WHERE TP_SEXO = 'M') AS count_m, count(*) FILTER (WHERE TP_SEXO = 'F') AS count_f,
       avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn, avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc
FROM days JOIN version ON since <= as_of AND (replaced IS NULL OR replaced > as_of)
WHERE SG_UF_PROVA IS NOT NULL
GROUP BY 1, 2 HAVING count_m > 0 AND count_f > 0
"""
