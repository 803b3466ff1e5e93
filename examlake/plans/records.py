"""Record-version and data-quality jobs over the candidate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators import quality, records
from examlake.operators.drift import CODES, SCORES, delivery_value_drift
from examlake.sources.catalog import write_bucketed
from examlake.sources.files import write_parquet
from examlake.sources.lake import Lake, scratch_lake
from examlake.sources.tables import read_table


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of each registration, ties between differing rows broken by a row hash."""
    return records.current_records(read_table(spark, data_dir, "exam_records"), whole_row_tie_break=True)


PROCESSING_DATABASE = "examlake_processing"


def dedup_latest_records_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current records written as the deduplicated processing table, bucketed by registration.

    Later jobs that join or group the current records by registration (score
    revisions, answer sheets) read the table's layout instead of shuffling
    the records again. The bucket count follows the session's shuffle
    partitions, so the window's output needs no further exchange to be written.
    """
    lake = lake or scratch_lake(spark, "dedup")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = write_bucketed(
        spark,
        current_records(spark, data_dir),
        lake.uri("processing", "current_records"),
        PROCESSING_DATABASE,
        "current_records",
        ("NU_INSCRICAO",),
        buckets,
        lake.uri("processing", "_catalog"),
    )
    return table


def delivery_file_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, registrations, rows still current and the load window."""
    return records.delivery_file_summary(read_table(spark, data_dir, "exam_records"))


def exact_duplicate_removal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct full record."""
    return records.exact_duplicates_removed(read_table(spark, data_dir, "exam_records"))


def registration_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations delivered in two or more differing versions."""
    return records.registration_conflicts(read_table(spark, data_dir, "exam_records"))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exam year and file, records loaded after the year's deadline."""
    return records.late_arrivals(read_table(spark, data_dir, "exam_records"))


def validate_records_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rule violations per record; clean rows land in the validated dataset, others in quarantine.

    Both come from one pass: the checked records are written once, split by
    status into ``checked_records/status=valid`` (the validated dataset) and
    ``checked_records/status=quarantine`` (with their rule names).
    """
    lake = lake or scratch_lake(spark, "validate")
    checked = quality.rule_violations(
        read_table(spark, data_dir, "exam_records"), read_table(spark, data_dir, "municipalities")
    )
    status = F.when(F.size("rules") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    root = lake.uri("processing", "checked_records")
    with_status = checked.withColumn("status", status)
    write_parquet(with_status, root, partition_by=("status",))
    stored = spark.read.schema(with_status.schema).parquet(root)
    return stored.where(F.col("status") == "quarantine").select(
        "NU_INSCRICAO", "source_file", "loaded_at", F.explode("rules").alias("rule")
    )


def essay_total_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose essay total differs from the sum of its marks."""
    return quality.essay_total_consistency(read_table(spark, data_dir, "exam_records"))


def orphan_reference_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code column, NULL codes and codes missing from their registry."""
    tables = [read_table(spark, data_dir, n) for n in ("exam_records", "municipalities", "schools", "answer_keys")]
    return quality.orphan_references(*tables)


def municipality_name_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed municipality names against registry names, exactly and normalised."""
    return quality.municipality_names(
        read_table(spark, data_dir, "exam_records"), read_table(spark, data_dir, "municipalities")
    )


def delivery_value_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files whose codes or scores are unusual for their exam year."""
    return delivery_value_drift(read_table(spark, data_dir, "exam_records"))


# Expected results in DuckDB SQL.

CURRENT_RECORDS_CTE = """
current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY NU_INSCRICAO ORDER BY loaded_at DESC, source_file DESC) AS _rn
    FROM exam_records WHERE NU_INSCRICAO IS NOT NULL)
  WHERE _rn = 1)
"""

DEDUP_LATEST_RECORDS_SQL = f"WITH {CURRENT_RECORDS_CTE} SELECT * FROM current"

EXACT_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM exam_records"

REGISTRATION_CONFLICTS_SQL = """
WITH v AS (
  SELECT *, count(*) AS c
  FROM exam_records WHERE NU_INSCRICAO IS NOT NULL
  GROUP BY ALL)
SELECT NU_INSCRICAO, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM v GROUP BY NU_INSCRICAO HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT NU_ANO, source_file, count(*) AS n_late,
       min(loaded_at) AS first_late_at, max(loaded_at) AS last_late_at
FROM exam_records
WHERE loaded_at >= make_timestamptz(NU_ANO + 1, 4, 1, 0, 0, 0, 'UTC')
GROUP BY NU_ANO, source_file
"""

ESSAY_TOTAL_CONSISTENCY_SQL = """
SELECT NU_INSCRICAO, NU_NOTA_REDACAO,
       NU_NOTA_COMP1 + NU_NOTA_COMP2 + NU_NOTA_COMP3 + NU_NOTA_COMP4 + NU_NOTA_COMP5 AS comp_sum,
       source_file, loaded_at
FROM exam_records
WHERE NU_NOTA_COMP1 IS NOT NULL AND NU_NOTA_COMP2 IS NOT NULL AND NU_NOTA_COMP3 IS NOT NULL
  AND NU_NOTA_COMP4 IS NOT NULL AND NU_NOTA_COMP5 IS NOT NULL AND NU_NOTA_REDACAO IS NOT NULL
  AND NU_NOTA_REDACAO <> NU_NOTA_COMP1 + NU_NOTA_COMP2 + NU_NOTA_COMP3 + NU_NOTA_COMP4 + NU_NOTA_COMP5
"""

VALIDATE_RECORDS_SQL = """
WITH checked AS (
  SELECT NU_INSCRICAO, source_file, loaded_at,
    [CASE WHEN NU_INSCRICAO IS NULL OR NOT regexp_full_match(CAST(NU_INSCRICAO AS VARCHAR), '[0-9]{12}') THEN 'id' END,
     CASE WHEN SG_UF_PROVA IS NULL OR SG_UF_PROVA NOT IN (SELECT SG_UF FROM municipalities) THEN 'state' END,
     CASE WHEN CO_MUNICIPIO_PROVA IS NULL OR CO_MUNICIPIO_PROVA NOT IN (SELECT CO_MUNICIPIO FROM municipalities) THEN 'municipality' END,
     CASE WHEN TP_SEXO IS NULL OR TP_SEXO NOT IN ('M', 'F') THEN 'sex' END,
     CASE WHEN TP_FAIXA_ETARIA IS NULL OR TP_FAIXA_ETARIA NOT BETWEEN 1 AND 20 THEN 'age_band' END,
     CASE WHEN (NU_NOTA_CN IS NULL AND TP_PRESENCA_CN IN (1, 2)) OR (NU_NOTA_CN IS NOT NULL AND TP_PRESENCA_CN = 0)
            OR NU_NOTA_CN < 0 OR NU_NOTA_CN > 1000
            OR (NU_NOTA_CH IS NULL AND TP_PRESENCA_CH IN (1, 2)) OR (NU_NOTA_CH IS NOT NULL AND TP_PRESENCA_CH = 0)
            OR NU_NOTA_CH < 0 OR NU_NOTA_CH > 1000
            OR (NU_NOTA_LC IS NULL AND TP_PRESENCA_LC IN (1, 2)) OR (NU_NOTA_LC IS NOT NULL AND TP_PRESENCA_LC = 0)
            OR NU_NOTA_LC < 0 OR NU_NOTA_LC > 1000
            OR (NU_NOTA_MT IS NULL AND TP_PRESENCA_MT IN (1, 2)) OR (NU_NOTA_MT IS NOT NULL AND TP_PRESENCA_MT = 0)
            OR NU_NOTA_MT < 0 OR NU_NOTA_MT > 1000 THEN 'score' END,
     CASE WHEN NU_NOTA_COMP1 IS NOT NULL AND NU_NOTA_COMP2 IS NOT NULL AND NU_NOTA_COMP3 IS NOT NULL
            AND NU_NOTA_COMP4 IS NOT NULL AND NU_NOTA_COMP5 IS NOT NULL AND NU_NOTA_REDACAO IS NOT NULL
            AND NU_NOTA_REDACAO <> NU_NOTA_COMP1 + NU_NOTA_COMP2 + NU_NOTA_COMP3 + NU_NOTA_COMP4 + NU_NOTA_COMP5
          THEN 'essay_total' END] AS rules
  FROM exam_records)
SELECT NU_INSCRICAO, source_file, loaded_at, rule
FROM (SELECT NU_INSCRICAO, source_file, loaded_at, unnest(rules) AS rule FROM checked)
WHERE rule IS NOT NULL
"""

ORPHAN_REFERENCE_REPORT_SQL = """
SELECT 'CO_MUNICIPIO_PROVA' AS code_column, count(*) FILTER (WHERE CO_MUNICIPIO_PROVA IS NULL) AS n_null,
       count(*) FILTER (WHERE CO_MUNICIPIO_PROVA NOT IN (SELECT CO_MUNICIPIO FROM municipalities)) AS n_orphan
FROM exam_records
UNION ALL
SELECT 'CO_ESCOLA', count(*) FILTER (WHERE CO_ESCOLA IS NULL),
       count(*) FILTER (WHERE CO_ESCOLA NOT IN (SELECT CO_ESCOLA FROM schools)) FROM exam_records
UNION ALL
SELECT 'CO_PROVA_CN', count(*) FILTER (WHERE CO_PROVA_CN IS NULL),
       count(*) FILTER (WHERE CO_PROVA_CN NOT IN (SELECT CO_PROVA FROM answer_keys)) FROM exam_records
UNION ALL
SELECT 'CO_PROVA_CH', count(*) FILTER (WHERE CO_PROVA_CH IS NULL),
       count(*) FILTER (WHERE CO_PROVA_CH NOT IN (SELECT CO_PROVA FROM answer_keys)) FROM exam_records
UNION ALL
SELECT 'CO_PROVA_LC', count(*) FILTER (WHERE CO_PROVA_LC IS NULL),
       count(*) FILTER (WHERE CO_PROVA_LC NOT IN (SELECT CO_PROVA FROM answer_keys)) FROM exam_records
UNION ALL
SELECT 'CO_PROVA_MT', count(*) FILTER (WHERE CO_PROVA_MT IS NULL),
       count(*) FILTER (WHERE CO_PROVA_MT NOT IN (SELECT CO_PROVA FROM answer_keys)) FROM exam_records
"""

MUNICIPALITY_NAME_RECONCILIATION_SQL = """
WITH pairs AS (
  SELECT CO_MUNICIPIO_PROVA, NO_MUNICIPIO_PROVA, count(*) AS n_rows
  FROM exam_records WHERE CO_MUNICIPIO_PROVA IS NOT NULL GROUP BY 1, 2)
SELECT p.CO_MUNICIPIO_PROVA, p.NO_MUNICIPIO_PROVA, m.NO_MUNICIPIO, p.n_rows,
       coalesce(p.NO_MUNICIPIO_PROVA = m.NO_MUNICIPIO, false) AS exact,
       coalesce(
         trim(regexp_replace(lower(strip_accents(nfc_normalize(p.NO_MUNICIPIO_PROVA))), '\\s+', ' ', 'g'))
         = trim(regexp_replace(lower(strip_accents(nfc_normalize(m.NO_MUNICIPIO))), '\\s+', ' ', 'g')),
         false) AS normalized
FROM pairs p JOIN municipalities m ON p.CO_MUNICIPIO_PROVA = m.CO_MUNICIPIO
"""

DELIVERY_FILE_SUMMARY_SQL = """
WITH flagged AS (
  SELECT NU_INSCRICAO, loaded_at, source_file,
         CASE WHEN NU_INSCRICAO IS NOT NULL AND rank() OVER (
                PARTITION BY NU_INSCRICAO ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST) = 1
              THEN 1 END AS is_current
  FROM exam_records)
SELECT source_file, count(*) AS n_rows, count(DISTINCT NU_INSCRICAO) AS n_registrations,
       count(is_current) AS n_current, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM flagged GROUP BY source_file
"""

DELIVERY_VALUE_DRIFT_SQL = f"""
WITH long AS (
  {" UNION ALL ".join(
    f"SELECT NU_ANO, source_file, '{c}' AS column_name, CAST({c} AS VARCHAR) AS code, CAST(NULL AS DOUBLE) AS x FROM exam_records"
    for c in CODES)}
  UNION ALL
  {" UNION ALL ".join(
    f"SELECT NU_ANO, source_file, '{c}', NULL, {c} FROM exam_records" for c in SCORES)}),
delivery AS (SELECT NU_ANO, source_file, column_name, count(*) AS n_rows, count(x) AS n_scores FROM long GROUP BY 1, 2, 3),
year AS (SELECT NU_ANO, column_name, sum(n_rows) AS n_rows, sum(n_scores) AS n_scores FROM delivery GROUP BY 1, 2),
value AS (SELECT NU_ANO, column_name, code, x, count(*) AS c FROM long GROUP BY 1, 2, 3, 4),
own AS (SELECT NU_ANO, source_file, column_name, code, x, count(*) AS c FROM long GROUP BY 1, 2, 3, 4, 5),
grid AS (
  SELECT d.*, v.code, v.x, v.c AS year_c, coalesce(o.c, 0) AS own_c,
         y.n_rows - d.n_rows AS other_rows, y.n_scores - d.n_scores AS other_scores
  FROM delivery d JOIN year y USING (NU_ANO, column_name) JOIN value v USING (NU_ANO, column_name)
  LEFT JOIN own o ON o.NU_ANO = d.NU_ANO AND o.source_file = d.source_file AND o.column_name = d.column_name
    AND o.code IS NOT DISTINCT FROM v.code AND o.x IS NOT DISTINCT FROM v.x),
codes AS (
  SELECT NU_ANO, source_file, column_name, n_rows,
         CASE WHEN any_value(other_rows) > 0
              THEN sum(abs(own_c / n_rows - (year_c - own_c) / nullif(other_rows, 0))) / 2 END AS distance
  FROM grid WHERE column_name NOT LIKE 'NU_NOTA%' GROUP BY 1, 2, 3, 4),
steps AS (
  SELECT *, sum(own_c) OVER w AS own_upto, sum(year_c - own_c) OVER w AS other_upto
  FROM grid WHERE column_name LIKE 'NU_NOTA%' AND x IS NOT NULL
  WINDOW w AS (PARTITION BY NU_ANO, source_file, column_name ORDER BY x)),
scores AS (
  SELECT NU_ANO, source_file, column_name,
         max(abs(own_upto / nullif(n_scores, 0) - other_upto / nullif(other_scores, 0))) AS distance
  FROM steps GROUP BY 1, 2, 3)
SELECT * FROM codes
UNION ALL
SELECT d.NU_ANO, d.source_file, d.column_name, d.n_rows, s.distance
FROM delivery d LEFT JOIN scores s USING (NU_ANO, source_file, column_name) WHERE d.column_name LIKE 'NU_NOTA%'
"""
