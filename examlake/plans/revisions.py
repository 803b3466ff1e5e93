"""Score-revision jobs: latest messages, revised records, score history, corrected profile."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from examlake.operators import aggregates as agg
from examlake.operators import revisions
from examlake.operators.records import current_records
from examlake.plans.profile import write_and_publish
from examlake.plans.records import CURRENT_RECORDS_CTE
from examlake.schema import SCORE_COLUMN
from examlake.sources.files import read_parquet, write_parquet
from examlake.sources.lake import Lake, scratch_lake
from examlake.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    current = current_records(read_table(spark, data_dir, "exam_records"))
    return current, read_table(spark, data_dir, "score_revisions")


def latest_revision_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision message per registration and area, with the count of messages."""
    return revisions.latest_revision_per_key(read_table(spark, data_dir, "score_revisions"))


def apply_score_revisions_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current records with the winning revisions merged in, stored as the revised processing table.

    The table is rebuilt from the current records and the whole feed, so
    applying the same feed again leaves it unchanged. Messages that cannot
    apply are counted per reason beside it; the current records are kept
    (memory, then disk) for both writes instead of being derived twice.
    """
    lake = lake or scratch_lake(spark, "revisions")
    current, feed = _inputs(spark, data_dir)
    current = current.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        uri = lake.uri("processing", "revised_records")
        write_parquet(revisions.apply_revisions(current, feed), uri)
        write_parquet(revisions.rejected_revisions(current, feed), lake.uri("processing", "revisions_rejected"))
    finally:
        current.unpersist()
    return read_parquet(spark, uri).select("NU_INSCRICAO", *SCORE_COLUMN.values(), "applied_areas")


def revision_rejections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision messages that cannot apply, counted per reason (unknown registration, stale, unknown area)."""
    return revisions.rejected_revisions(*_inputs(spark, data_dir))


def score_history_versions_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Validity-dated versions of each revised score, stored as the history table."""
    lake = lake or scratch_lake(spark, "score-history")
    uri = lake.uri("processing", "score_history")
    write_parquet(revisions.score_history(*_inputs(spark, data_dir)), uri)
    return read_parquet(spark, uri)


def corrected_state_profile_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """State profile over current records with revisions applied, written and published."""
    lake = lake or scratch_lake(spark, "corrected-profile")
    profile = agg.state_profile(revisions.apply_revisions(*_inputs(spark, data_dir)))
    return write_and_publish(spark, lake, profile, "corrected_state_profile")


# Expected results in DuckDB SQL.

REVISIONS_CTE = f"""{CURRENT_RECORDS_CTE},
msgs AS (
  SELECT DISTINCT revision_id, NU_INSCRICAO, upper(trim(SG_AREA)) AS area, NU_NOTA_NOVA, revised_at
  FROM score_revisions),
applying AS (
  SELECT m.* FROM msgs m JOIN current c USING (NU_INSCRICAO)
  WHERE m.area IN ('CN', 'CH', 'LC', 'MT', 'REDACAO') AND m.revised_at > c.loaded_at),
win AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, area ORDER BY revised_at DESC, revision_id DESC) AS _rn
    FROM applying) WHERE _rn = 1),
revised AS (
  SELECT c.* REPLACE (
      CASE WHEN cn.area IS NOT NULL THEN cn.NU_NOTA_NOVA ELSE c.NU_NOTA_CN END AS NU_NOTA_CN,
      CASE WHEN ch.area IS NOT NULL THEN ch.NU_NOTA_NOVA ELSE c.NU_NOTA_CH END AS NU_NOTA_CH,
      CASE WHEN lc.area IS NOT NULL THEN lc.NU_NOTA_NOVA ELSE c.NU_NOTA_LC END AS NU_NOTA_LC,
      CASE WHEN mt.area IS NOT NULL THEN mt.NU_NOTA_NOVA ELSE c.NU_NOTA_MT END AS NU_NOTA_MT,
      CASE WHEN rd.area IS NOT NULL THEN rd.NU_NOTA_NOVA ELSE c.NU_NOTA_REDACAO END AS NU_NOTA_REDACAO),
    CAST((cn.area IS NOT NULL)::INT + (ch.area IS NOT NULL)::INT + (lc.area IS NOT NULL)::INT
         + (mt.area IS NOT NULL)::INT + (rd.area IS NOT NULL)::INT AS INTEGER) AS applied_areas
  FROM current c
  LEFT JOIN win cn ON cn.NU_INSCRICAO = c.NU_INSCRICAO AND cn.area = 'CN'
  LEFT JOIN win ch ON ch.NU_INSCRICAO = c.NU_INSCRICAO AND ch.area = 'CH'
  LEFT JOIN win lc ON lc.NU_INSCRICAO = c.NU_INSCRICAO AND lc.area = 'LC'
  LEFT JOIN win mt ON mt.NU_INSCRICAO = c.NU_INSCRICAO AND mt.area = 'MT'
  LEFT JOIN win rd ON rd.NU_INSCRICAO = c.NU_INSCRICAO AND rd.area = 'REDACAO')
"""

APPLY_SCORE_REVISIONS_SQL = f"""WITH {REVISIONS_CTE}
SELECT NU_INSCRICAO, NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, NU_NOTA_REDACAO, applied_areas FROM revised
"""

LATEST_REVISION_PER_KEY_SQL = """
WITH msgs AS (
  SELECT DISTINCT revision_id, NU_INSCRICAO, upper(trim(SG_AREA)) AS area, NU_NOTA_NOVA, revised_at
  FROM score_revisions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, area ORDER BY revised_at DESC, revision_id DESC) AS _rn
  FROM msgs),
counts AS (SELECT NU_INSCRICAO, area, count(DISTINCT revision_id) AS n_revisions FROM msgs GROUP BY 1, 2)
SELECT r.NU_INSCRICAO, r.area, r.revision_id, r.NU_NOTA_NOVA, r.revised_at, c.n_revisions
FROM ranked r JOIN counts c USING (NU_INSCRICAO, area) WHERE r._rn = 1
"""

SCORE_HISTORY_VERSIONS_SQL = f"""WITH {REVISIONS_CTE},
keys AS (SELECT DISTINCT NU_INSCRICAO, area FROM applying),
base AS (
  SELECT c.NU_INSCRICAO, k.area,
         CASE k.area WHEN 'CN' THEN c.NU_NOTA_CN WHEN 'CH' THEN c.NU_NOTA_CH WHEN 'LC' THEN c.NU_NOTA_LC
                     WHEN 'MT' THEN c.NU_NOTA_MT ELSE c.NU_NOTA_REDACAO END AS score,
         c.loaded_at AS valid_from, CAST(NULL AS BIGINT) AS revision_id
  FROM current c JOIN keys k USING (NU_INSCRICAO)),
versions AS (
  SELECT * FROM base
  UNION ALL
  SELECT NU_INSCRICAO, area, NU_NOTA_NOVA, revised_at, revision_id FROM applying)
SELECT NU_INSCRICAO, area, CAST(row_number() OVER w AS INTEGER) AS version, score, valid_from,
       lead(valid_from) OVER w AS valid_to, (lead(area) OVER w) IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY NU_INSCRICAO, area ORDER BY valid_from, revision_id NULLS FIRST)
"""

CORRECTED_STATE_PROFILE_SQL = f"""WITH {REVISIONS_CTE}
SELECT SG_UF_PROVA,
       avg(TP_FAIXA_ETARIA) AS med_nu_idade,
       count(*) FILTER (WHERE TP_SEXO = 'M') AS count_m,
       count(*) FILTER (WHERE TP_SEXO = 'F') AS count_f,
       avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn,
       avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc
FROM revised
WHERE SG_UF_PROVA IS NOT NULL
GROUP BY SG_UF_PROVA
HAVING count(*) FILTER (WHERE TP_SEXO = 'M') > 0 AND count(*) FILTER (WHERE TP_SEXO = 'F') > 0
"""

REVISION_REJECTIONS_SQL = f"""WITH {CURRENT_RECORDS_CTE},
msgs AS (
  SELECT DISTINCT revision_id, NU_INSCRICAO, upper(trim(SG_AREA)) AS area, NU_NOTA_NOVA, revised_at
  FROM score_revisions),
checked AS (
  SELECT CASE WHEN m.area NOT IN ('CN', 'CH', 'LC', 'MT', 'REDACAO') THEN 'unknown_area'
              WHEN c.loaded_at IS NULL THEN 'unknown_registration'
              WHEN m.revised_at <= c.loaded_at THEN 'stale' END AS reason
  FROM msgs m LEFT JOIN current c USING (NU_INSCRICAO))
SELECT reason, count(*) AS n_messages FROM checked WHERE reason IS NOT NULL GROUP BY reason
"""
