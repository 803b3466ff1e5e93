"""Analytics jobs over current records: score distributions, gaps, roll-ups, places and schools.

Every job starts from the current records (latest version per registration)
of ``exam_records`` and joins registries where it names places or schools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.operators import places, scores
from examlake.operators.records import current_records
from examlake.plans.records import CURRENT_RECORDS_CTE
from examlake.schema import AREAS, presence, score
from examlake.sources.tables import read_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_records(read_table(spark, data_dir, "exam_records"))


def _current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with only their area scores, the same on every evaluation.

    Jobs that join scores to statistics of these scores evaluate the records
    twice, so tied versions that differ need a fixed winner.
    """
    columns = ["NU_INSCRICAO", "NU_ANO", *map(presence, AREAS), *map(score, AREAS), "loaded_at", "source_file"]
    return current_records(read_table(spark, data_dir, "exam_records").select(*columns), whole_row_tie_break=True)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def score_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of sat area scores in 50-point bins per area and year."""
    return scores.score_histogram(_current(spark, data_dir))


def candidate_percentile_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of each sat score within its year and area."""
    return scores.percentile_ranks(_current_scores(spark, data_dir))


def score_zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sat score standardised within its year and area."""
    return scores.zscores(_current_scores(spark, data_dir))


def score_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between each pair of area scores per year."""
    return scores.score_correlations(_current(spark, data_dir))


def sex_gap_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of M minus F per state, year and area."""
    return scores.sex_gaps(_current(spark, data_dir))


def income_band_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean mathematics score by year and income band, with totals."""
    return scores.income_band_rollup(_current(spark, data_dir))


def profile_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean mathematics score over every combination of state, sex and age band."""
    return scores.profile_cube(_current(spark, data_dir))


def presence_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance, absence and elimination counts per state, year and exam day."""
    return scores.presence_rates(_current(spark, data_dir))


def essay_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Essay outcomes per state, year and status."""
    return scores.essay_status_summary(_current(spark, data_dir))


def essay_component_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean competence marks per state and year, normal essays only."""
    return scores.essay_component_means(_current(spark, data_dir))


def year_over_year_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mathematics score per state and year with the change from the previous year."""
    return scores.year_over_year(_current(spark, data_dir))


def score_quantiles_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank score percentiles per year and area."""
    return scores.exact_quantiles(_current(spark, data_dir))


def score_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based score percentiles per year and area."""
    return scores.approximate_quantiles(_current(spark, data_dir))


def municipality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate count and mean scores per registered test municipality."""
    return places.municipality_profile(_current(spark, data_dir), _table(spark, data_dir, "municipalities"))


def region_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate count and mean scores per region and year."""
    return places.region_profile(_current(spark, data_dir), _table(spark, data_dir, "municipalities"))


def top_municipalities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty test municipalities with most candidates, ties kept."""
    return places.top_municipalities(_current(spark, data_dir), _table(spark, data_dir, "municipalities"))


def school_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools ranked within state and year by mean objective score."""
    return places.school_ranking(
        _current(spark, data_dir), _table(spark, data_dir, "schools"), _table(spark, data_dir, "municipalities")
    )


def top_schools_per_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best schools per state and year, ties at the cut kept."""
    return places.top_schools(
        _current(spark, data_dir), _table(spark, data_dir, "schools"), _table(spark, data_dir, "municipalities")
    )


def school_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools more than three deviations from their state's school mean."""
    return places.school_outliers(
        _current(spark, data_dir), _table(spark, data_dir, "schools"), _table(spark, data_dir, "municipalities")
    )


def school_type_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores by administrative type of the candidate's school, per year."""
    return places.school_type_gap(_current(spark, data_dir), _table(spark, data_dir, "schools"))


def rural_urban_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urban minus rural mean mathematics score per school state and year."""
    return places.rural_urban_gap(
        _current(spark, data_dir), _table(spark, data_dir, "schools"), _table(spark, data_dir, "municipalities")
    )


# Expected results in DuckDB SQL.

SCORES_CTE = f"""{CURRENT_RECORDS_CTE},
s AS (
  SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, TP_SEXO, 'CN' AS area, NU_NOTA_CN AS score FROM current
    WHERE TP_PRESENCA_CN = 1 AND NU_NOTA_CN IS NOT NULL
  UNION ALL
  SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, TP_SEXO, 'CH', NU_NOTA_CH FROM current
    WHERE TP_PRESENCA_CH = 1 AND NU_NOTA_CH IS NOT NULL
  UNION ALL
  SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, TP_SEXO, 'LC', NU_NOTA_LC FROM current
    WHERE TP_PRESENCA_LC = 1 AND NU_NOTA_LC IS NOT NULL
  UNION ALL
  SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, TP_SEXO, 'MT', NU_NOTA_MT FROM current
    WHERE TP_PRESENCA_MT = 1 AND NU_NOTA_MT IS NOT NULL)
"""

SCORE_HISTOGRAM_SQL = f"""WITH {SCORES_CTE}
SELECT area, NU_ANO, floor(score / 50) * 50 AS bin_start, count(*) AS n FROM s GROUP BY 1, 2, 3
"""

CANDIDATE_PERCENTILE_RANK_SQL = f"""WITH {SCORES_CTE}
SELECT NU_INSCRICAO, area, NU_ANO, score,
       percent_rank() OVER (PARTITION BY area, NU_ANO ORDER BY score) AS pct_rank
FROM s
"""

SCORE_ZSCORE_SQL = f"""WITH {SCORES_CTE}
SELECT NU_INSCRICAO, area, NU_ANO, score,
       CASE WHEN count(*) OVER w >= 2 AND stddev_samp(score) OVER w > 0
            THEN (score - avg(score) OVER w) / stddev_samp(score) OVER w END AS zscore
FROM s WINDOW w AS (PARTITION BY area, NU_ANO)
"""

SCORE_CORRELATION_SQL = f"""WITH {CURRENT_RECORDS_CTE},
sat AS (
  SELECT NU_ANO,
    CASE WHEN TP_PRESENCA_CN = 1 THEN NU_NOTA_CN END AS CN,
    CASE WHEN TP_PRESENCA_CH = 1 THEN NU_NOTA_CH END AS CH,
    CASE WHEN TP_PRESENCA_LC = 1 THEN NU_NOTA_LC END AS LC,
    CASE WHEN TP_PRESENCA_MT = 1 THEN NU_NOTA_MT END AS MT
  FROM current),
pairs AS (
  SELECT NU_ANO, 'CN' AS area_a, 'CH' AS area_b, CN AS a, CH AS b FROM sat
  UNION ALL SELECT NU_ANO, 'CN', 'LC', CN, LC FROM sat
  UNION ALL SELECT NU_ANO, 'CN', 'MT', CN, MT FROM sat
  UNION ALL SELECT NU_ANO, 'CH', 'LC', CH, LC FROM sat
  UNION ALL SELECT NU_ANO, 'CH', 'MT', CH, MT FROM sat
  UNION ALL SELECT NU_ANO, 'LC', 'MT', LC, MT FROM sat),
both_present AS (
  SELECT NU_ANO, area_a, area_b,
         CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a END AS a,
         CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN b END AS b
  FROM pairs)
SELECT NU_ANO, area_a, area_b, count(a) AS n_pairs,
       CASE WHEN count(a) >= 2 AND stddev_samp(a) > 0 AND stddev_samp(b) > 0
            THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END AS corr
FROM both_present GROUP BY 1, 2, 3
"""

SEX_GAP_BY_STATE_SQL = f"""WITH {SCORES_CTE}
SELECT * FROM (
  SELECT upper(trim(SG_UF_PROVA)) AS state, NU_ANO, area,
         avg(score) FILTER (WHERE upper(trim(TP_SEXO)) = 'M') AS mean_m,
         avg(score) FILTER (WHERE upper(trim(TP_SEXO)) = 'F') AS mean_f,
         avg(score) FILTER (WHERE upper(trim(TP_SEXO)) = 'M')
           - avg(score) FILTER (WHERE upper(trim(TP_SEXO)) = 'F') AS gap
  FROM s WHERE SG_UF_PROVA IS NOT NULL GROUP BY 1, 2, 3)
WHERE mean_m IS NOT NULL AND mean_f IS NOT NULL
"""

INCOME_BAND_ROLLUP_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT NU_ANO, Q006,
       CASE grouping(NU_ANO, Q006) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
       count(*) AS n_candidates,
       avg(CASE WHEN TP_PRESENCA_MT = 1 THEN NU_NOTA_MT END) AS mean_mt
FROM current WHERE Q006 IS NOT NULL
GROUP BY ROLLUP (NU_ANO, Q006)
"""

PROFILE_CUBE_SQL = f"""WITH {CURRENT_RECORDS_CTE},
d AS (SELECT upper(trim(SG_UF_PROVA)) AS state, upper(trim(TP_SEXO)) AS sex, TP_FAIXA_ETARIA,
             TP_PRESENCA_MT, NU_NOTA_MT FROM current)
SELECT state, sex, TP_FAIXA_ETARIA, CAST(grouping(state, sex, TP_FAIXA_ETARIA) AS INTEGER) AS grouping,
       count(*) AS n, avg(CASE WHEN TP_PRESENCA_MT = 1 THEN NU_NOTA_MT END) AS mean_mt
FROM d GROUP BY CUBE (state, sex, TP_FAIXA_ETARIA)
"""

PRESENCE_RATES_SQL = f"""WITH {CURRENT_RECORDS_CTE},
days AS (
  SELECT upper(trim(SG_UF_PROVA)) AS state, NU_ANO, 1 AS day, TP_PRESENCA_CH AS p FROM current
    WHERE SG_UF_PROVA IS NOT NULL
  UNION ALL
  SELECT upper(trim(SG_UF_PROVA)), NU_ANO, 2, TP_PRESENCA_MT FROM current WHERE SG_UF_PROVA IS NOT NULL)
SELECT state, NU_ANO, day, count(*) AS n_registered,
       count(*) FILTER (WHERE p = 0) AS n_absent, count(*) FILTER (WHERE p = 1) AS n_present,
       count(*) FILTER (WHERE p = 2) AS n_eliminated,
       count(*) FILTER (WHERE p = 0) / count(*) AS absent_rate
FROM days GROUP BY 1, 2, 3
"""

ESSAY_STATUS_SUMMARY_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT upper(trim(SG_UF_PROVA)) AS state, NU_ANO, TP_STATUS_REDACAO, count(*) AS n,
       avg(NU_NOTA_REDACAO) AS mean_total, count(*) FILTER (WHERE NU_NOTA_REDACAO = 0) AS n_zero
FROM current WHERE SG_UF_PROVA IS NOT NULL AND TP_STATUS_REDACAO IS NOT NULL
GROUP BY 1, 2, 3
"""

ESSAY_COMPONENT_MEANS_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT upper(trim(SG_UF_PROVA)) AS state, NU_ANO, count(*) AS n,
       avg(NU_NOTA_COMP1) AS mean_comp1, avg(NU_NOTA_COMP2) AS mean_comp2, avg(NU_NOTA_COMP3) AS mean_comp3,
       avg(NU_NOTA_COMP4) AS mean_comp4, avg(NU_NOTA_COMP5) AS mean_comp5
FROM current WHERE SG_UF_PROVA IS NOT NULL AND TP_STATUS_REDACAO = 1
GROUP BY 1, 2
"""

YEAR_OVER_YEAR_TRENDS_SQL = f"""WITH {CURRENT_RECORDS_CTE},
m AS (
  SELECT upper(trim(SG_UF_PROVA)) AS state, NU_ANO, avg(NU_NOTA_MT) AS mean_mt
  FROM current WHERE SG_UF_PROVA IS NOT NULL AND TP_PRESENCA_MT = 1 AND NU_NOTA_MT IS NOT NULL
  GROUP BY 1, 2)
SELECT state, NU_ANO, mean_mt, lag(mean_mt) OVER w AS prev_mean_mt, mean_mt - lag(mean_mt) OVER w AS change
FROM m WINDOW w AS (PARTITION BY state ORDER BY NU_ANO)
"""

QUANTILES_CTE = f"""{SCORES_CTE},
counted AS (
  SELECT NU_ANO, area, score, count(*) OVER (PARTITION BY NU_ANO, area) AS n,
         count(*) OVER (PARTITION BY NU_ANO, area ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below
  FROM s),
qs AS (SELECT unnest([0.10, 0.25, 0.50, 0.75, 0.90]::DECIMAL(3,2)[]) AS q)
"""

SCORE_QUANTILES_EXACT_SQL = f"""WITH {QUANTILES_CTE}
SELECT NU_ANO, area, CAST(q AS DOUBLE) AS quantile, min(score) AS value, any_value(n) AS n
FROM counted, qs WHERE at_or_below >= ceil(q * n)
GROUP BY NU_ANO, area, q
"""

MUNICIPALITY_PROFILE_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT m.CO_MUNICIPIO, m.NO_MUNICIPIO, m.SG_UF, count(*) AS n_candidates,
       avg(CASE WHEN TP_PRESENCA_CN = 1 THEN NU_NOTA_CN END) AS mean_cn,
       avg(CASE WHEN TP_PRESENCA_CH = 1 THEN NU_NOTA_CH END) AS mean_ch,
       avg(CASE WHEN TP_PRESENCA_LC = 1 THEN NU_NOTA_LC END) AS mean_lc,
       avg(CASE WHEN TP_PRESENCA_MT = 1 THEN NU_NOTA_MT END) AS mean_mt,
       avg(CASE WHEN TP_STATUS_REDACAO = 1 THEN NU_NOTA_REDACAO END) AS mean_redacao
FROM current c JOIN municipalities m ON c.CO_MUNICIPIO_PROVA = m.CO_MUNICIPIO
GROUP BY 1, 2, 3
"""

REGION_PROFILE_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT m.NO_REGIAO, c.NU_ANO, count(*) AS n,
       avg(CASE WHEN TP_PRESENCA_CN = 1 THEN NU_NOTA_CN END) AS mean_cn,
       avg(CASE WHEN TP_PRESENCA_CH = 1 THEN NU_NOTA_CH END) AS mean_ch,
       avg(CASE WHEN TP_PRESENCA_LC = 1 THEN NU_NOTA_LC END) AS mean_lc,
       avg(CASE WHEN TP_PRESENCA_MT = 1 THEN NU_NOTA_MT END) AS mean_mt
FROM current c JOIN municipalities m ON c.CO_MUNICIPIO_PROVA = m.CO_MUNICIPIO
GROUP BY 1, 2
"""

TOP_MUNICIPALITIES_SQL = f"""WITH {CURRENT_RECORDS_CTE},
counts AS (
  SELECT m.CO_MUNICIPIO, m.NO_MUNICIPIO, m.SG_UF, count(*) AS n_candidates
  FROM current c JOIN municipalities m ON c.CO_MUNICIPIO_PROVA = m.CO_MUNICIPIO GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (ORDER BY n_candidates DESC) AS INTEGER) AS rank FROM counts)
WHERE rank <= 20
"""

SCHOOLS_CTE = f"""{CURRENT_RECORDS_CTE},
eligible AS (
  SELECT c.* FROM current c
  WHERE TP_PRESENCA_CN = 1 AND TP_PRESENCA_CH = 1 AND TP_PRESENCA_LC = 1 AND TP_PRESENCA_MT = 1
    AND CO_ESCOLA IN (SELECT CO_ESCOLA FROM schools)),
per_school AS (
  SELECT NU_ANO, CO_ESCOLA, count(*) AS n_present,
         avg((NU_NOTA_CN + NU_NOTA_CH + NU_NOTA_LC + NU_NOTA_MT) / 4) AS mean_objective
  FROM eligible GROUP BY 1, 2 HAVING count(*) >= 10),
ranked AS (
  SELECT p.NU_ANO, m.SG_UF, p.CO_ESCOLA, sc.NO_ESCOLA, p.n_present, p.mean_objective,
         CAST(rank() OVER (PARTITION BY p.NU_ANO, m.SG_UF ORDER BY p.mean_objective DESC) AS INTEGER) AS rank
  FROM per_school p JOIN schools sc USING (CO_ESCOLA)
  LEFT JOIN municipalities m ON sc.CO_MUNICIPIO = m.CO_MUNICIPIO)
"""

SCHOOL_RANKING_SQL = f"WITH {SCHOOLS_CTE} SELECT * FROM ranked"

TOP_SCHOOLS_PER_STATE_SQL = f"WITH {SCHOOLS_CTE} SELECT * FROM ranked WHERE rank <= 10"

SCHOOL_OUTLIERS_SQL = f"""WITH {SCHOOLS_CTE},
stats AS (
  SELECT NU_ANO, SG_UF, CO_ESCOLA, mean_objective,
         avg(mean_objective) OVER w AS m, stddev_samp(mean_objective) OVER w AS s
  FROM ranked WINDOW w AS (PARTITION BY NU_ANO, SG_UF))
SELECT NU_ANO, SG_UF, CO_ESCOLA, mean_objective, (mean_objective - m) / s AS zscore
FROM stats WHERE s > 0 AND abs(mean_objective - m) > 3 * s
"""

SCHOOL_TYPE_GAP_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT c.NU_ANO, sc.TP_DEPENDENCIA_ADM, count(*) AS n,
       avg(CASE WHEN TP_PRESENCA_CN = 1 THEN NU_NOTA_CN END) AS mean_cn,
       avg(CASE WHEN TP_PRESENCA_CH = 1 THEN NU_NOTA_CH END) AS mean_ch,
       avg(CASE WHEN TP_PRESENCA_LC = 1 THEN NU_NOTA_LC END) AS mean_lc,
       avg(CASE WHEN TP_PRESENCA_MT = 1 THEN NU_NOTA_MT END) AS mean_mt
FROM current c JOIN schools sc USING (CO_ESCOLA)
GROUP BY 1, 2
"""

RURAL_URBAN_GAP_SQL = f"""WITH {CURRENT_RECORDS_CTE},
g AS (
  SELECT m.SG_UF, c.NU_ANO,
         avg(CASE WHEN TP_PRESENCA_MT = 1 AND sc.TP_LOCALIZACAO = 1 THEN NU_NOTA_MT END) AS mean_urban,
         avg(CASE WHEN TP_PRESENCA_MT = 1 AND sc.TP_LOCALIZACAO = 2 THEN NU_NOTA_MT END) AS mean_rural
  FROM current c JOIN schools sc USING (CO_ESCOLA)
  LEFT JOIN municipalities m ON sc.CO_MUNICIPIO = m.CO_MUNICIPIO
  GROUP BY 1, 2)
SELECT SG_UF, NU_ANO, mean_urban, mean_rural, mean_urban - mean_rural AS gap
FROM g WHERE mean_urban IS NOT NULL AND mean_rural IS NOT NULL
"""
