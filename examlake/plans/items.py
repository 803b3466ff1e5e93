"""Answer-sheet jobs: scoring against booklet keys, item statistics, copying signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.operators import items
from examlake.operators.records import current_records
from examlake.plans.records import CURRENT_RECORDS_CTE
from examlake.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return current_records(read_table(spark, data_dir, "exam_records")), read_table(spark, data_dir, "answer_keys")


def objective_answer_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, blank and double-marked answers per candidate and area."""
    return items.objective_scoring(*_inputs(spark, data_dir))


def item_difficulty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of takers answering each booklet item correctly."""
    return items.item_difficulty(*_inputs(spark, data_dir))


def item_discrimination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-biserial discrimination of each booklet item."""
    return items.item_discrimination(*_inputs(spark, data_dir))


def answer_option_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each mark was given for each booklet item."""
    return items.answer_option_distribution(*_inputs(spark, data_dir))


def booklet_equivalence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booklet colours of the same year and area compared by mean correct and mean score."""
    return items.booklet_equivalence(*_inputs(spark, data_dir))


def identical_answer_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of candidates at one test municipality with identical answer strings."""
    return items.identical_answer_groups(current_records(read_table(spark, data_dir, "exam_records")))


def booklet_item_linking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's place in every booklet colour, and the answers to all its copies pooled."""
    return items.booklet_item_linking(*_inputs(spark, data_dir), read_table(spark, data_dir, "booklet_items"))


def item_bias_by_sex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that favour M or F candidates among takers who did equally well."""
    return items.item_bias_by_sex(*_inputs(spark, data_dir), read_table(spark, data_dir, "booklet_items"))


def wrong_booklet_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer sheets that were probably marked against the wrong booklet colour."""
    return items.wrong_booklets(*_inputs(spark, data_dir))


# Expected results in DuckDB SQL.

SHEETS_CTE = f"""{CURRENT_RECORDS_CTE},
sheets AS (
  SELECT NU_INSCRICAO, NU_ANO, CO_MUNICIPIO_PROVA, 'CN' AS area, CO_PROVA_CN AS CO_PROVA,
         TX_RESPOSTAS_CN AS answers, TP_PRESENCA_CN AS present, NU_NOTA_CN AS score
  FROM current WHERE TX_RESPOSTAS_CN IS NOT NULL
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, CO_MUNICIPIO_PROVA, 'CH', CO_PROVA_CH, TX_RESPOSTAS_CH, TP_PRESENCA_CH, NU_NOTA_CH
  FROM current WHERE TX_RESPOSTAS_CH IS NOT NULL
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, CO_MUNICIPIO_PROVA, 'LC', CO_PROVA_LC, TX_RESPOSTAS_LC, TP_PRESENCA_LC, NU_NOTA_LC
  FROM current WHERE TX_RESPOSTAS_LC IS NOT NULL
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, CO_MUNICIPIO_PROVA, 'MT', CO_PROVA_MT, TX_RESPOSTAS_MT, TP_PRESENCA_MT, NU_NOTA_MT
  FROM current WHERE TX_RESPOSTAS_MT IS NOT NULL),
keyed AS (
  SELECT s.*, k.TX_GABARITO, k.TX_COR, k.NU_ANO AS key_year
  FROM sheets s JOIN answer_keys k ON k.CO_PROVA = s.CO_PROVA AND k.SG_AREA = s.area),
item_rows AS (
  SELECT CO_PROVA, NU_INSCRICAO, area, i AS item, substring(answers, i, 1) AS mark,
         substring(TX_GABARITO, i, 1) AS key_mark,
         substring(answers, i, 1) = substring(TX_GABARITO, i, 1)
           AND substring(answers, i, 1) NOT IN ('', '.', '*') AS correct
  FROM keyed, range(1, 46) AS r(i)),
totals AS (
  SELECT CO_PROVA, NU_INSCRICAO, area, sum(correct::INT) AS t FROM item_rows GROUP BY 1, 2, 3)
"""

OBJECTIVE_ANSWER_SCORING_SQL = f"""WITH {SHEETS_CTE}
SELECT s.NU_INSCRICAO, s.area, s.CO_PROVA, CAST(t.t AS INTEGER) AS n_correct,
       CAST(length(s.answers) - length(replace(s.answers, '.', '')) AS INTEGER) AS n_blank,
       CAST(length(s.answers) - length(replace(s.answers, '*', '')) AS INTEGER) AS n_double
FROM sheets s LEFT JOIN totals t USING (NU_INSCRICAO, area)
"""

ITEM_DIFFICULTY_SQL = f"""WITH {SHEETS_CTE}
SELECT CO_PROVA, CAST(item AS INTEGER) AS item, count(*) AS n_takers, count(*) FILTER (WHERE correct) AS n_correct,
       count(*) FILTER (WHERE correct) / count(*) AS p_correct
FROM item_rows GROUP BY 1, 2
"""

ITEM_DISCRIMINATION_SQL = f"""WITH {SHEETS_CTE},
xt AS (SELECT i.CO_PROVA, i.item, i.correct::DOUBLE AS x, t.t::DOUBLE AS t
       FROM item_rows i JOIN totals t USING (CO_PROVA, NU_INSCRICAO, area))
SELECT CO_PROVA, CAST(item AS INTEGER) AS item, count(*) AS n_takers,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(t) > 0
            THEN covar_samp(x, t) / (stddev_samp(x) * stddev_samp(t)) END AS discrimination
FROM xt GROUP BY 1, 2
"""

BOOKLET_ITEM_LINKING_SQL = f"""WITH {SHEETS_CTE},
found AS (
  SELECT CO_PROVA, item, count(*) AS n, count(*) FILTER (WHERE correct) AS c FROM item_rows GROUP BY 1, 2)
SELECT k.NU_ANO, k.SG_AREA, b.CO_ITEM, b.CO_PROVA, k.TX_COR, b.CO_POSICAO, coalesce(f.n, 0) AS n_takers,
       f.c / f.n AS p_correct, CAST(coalesce(sum(f.n) OVER w, 0) AS BIGINT) AS n_item, sum(f.c) OVER w / sum(f.n) OVER w AS p_item
FROM booklet_items b JOIN answer_keys k USING (CO_PROVA)
LEFT JOIN found f ON f.CO_PROVA = b.CO_PROVA AND f.item = b.CO_POSICAO
WHERE b.CO_POSICAO BETWEEN 1 AND 45
WINDOW w AS (PARTITION BY k.NU_ANO, k.SG_AREA, b.CO_ITEM)
"""

ITEM_BIAS_BY_SEX_SQL = f"""WITH {SHEETS_CTE},
answer AS (
  SELECT k.NU_ANO, k.SG_AREA, b.CO_ITEM, t.t, c.TP_SEXO AS sex, i.correct
  FROM item_rows i JOIN totals t USING (CO_PROVA, NU_INSCRICAO, area)
  JOIN current c USING (NU_INSCRICAO) JOIN answer_keys k ON k.CO_PROVA = i.CO_PROVA
  JOIN booklet_items b ON b.CO_PROVA = i.CO_PROVA AND b.CO_POSICAO = i.item
  WHERE c.TP_SEXO IN ('M', 'F')),
grouped AS (
  SELECT NU_ANO, SG_AREA, CO_ITEM, t, count(*) AS n,
         count(*) FILTER (WHERE sex = 'M' AND correct) AS mr, count(*) FILTER (WHERE sex = 'M' AND NOT correct) AS mw,
         count(*) FILTER (WHERE sex = 'F' AND correct) AS fr, count(*) FILTER (WHERE sex = 'F' AND NOT correct) AS fw
  FROM answer GROUP BY 1, 2, 3, 4)
SELECT NU_ANO, SG_AREA, CO_ITEM, CAST(sum(mr + mw) AS BIGINT) AS n_m, CAST(sum(fr + fw) AS BIGINT) AS n_f,
       sum(mr * fw / n) / nullif(sum(mw * fr / n), 0) AS odds_ratio
FROM grouped GROUP BY 1, 2, 3
"""

ANSWER_OPTION_DISTRIBUTION_SQL = f"""WITH {SHEETS_CTE}
SELECT CO_PROVA, CAST(item AS INTEGER) AS item, mark, count(*) AS n, any_value(mark = key_mark) AS is_key
FROM item_rows WHERE mark <> '' GROUP BY 1, 2, 3
"""

BOOKLET_EQUIVALENCE_SQL = f"""WITH {SHEETS_CTE},
per_booklet AS (
  SELECT k.CO_PROVA, k.key_year AS NU_ANO, k.area AS SG_AREA, k.TX_COR, count(*) AS n_takers,
         sum(t.t) AS sum_correct, avg(t.t) AS mean_correct,
         avg(CASE WHEN k.present = 1 THEN k.score END) AS mean_score
  FROM keyed k JOIN totals t USING (NU_INSCRICAO, area)
  GROUP BY 1, 2, 3, 4)
SELECT CO_PROVA, NU_ANO, SG_AREA, TX_COR, n_takers, mean_correct, mean_score,
       mean_correct - sum(sum_correct) OVER w / sum(n_takers) OVER w AS diff_correct
FROM per_booklet WINDOW w AS (PARTITION BY NU_ANO, SG_AREA)
"""

IDENTICAL_ANSWER_GROUPS_SQL = f"""WITH {SHEETS_CTE}
SELECT NU_ANO, CO_MUNICIPIO_PROVA, area, answers AS TX_RESPOSTAS, count(*) AS n_candidates,
       list(NU_INSCRICAO ORDER BY NU_INSCRICAO) AS ids
FROM sheets
WHERE CO_MUNICIPIO_PROVA IS NOT NULL AND length(answers) - length(replace(answers, '.', '')) <= 5
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

WRONG_BOOKLET_CHECK_SQL = f"""WITH {SHEETS_CTE},
tried AS (
  SELECT s.NU_INSCRICAO, s.area, s.CO_PROVA, o.CO_PROVA AS other,
         len(list_filter(range(1, 46), lambda i: substring(s.answers, i, 1) IN ('A', 'B', 'C', 'D', 'E')
                                                AND substring(s.answers, i, 1) = substring(o.TX_GABARITO, i, 1))) AS n
  FROM keyed s JOIN answer_keys o ON o.NU_ANO = s.key_year AND o.SG_AREA = s.area),
ranked AS (
  SELECT *, max(n) FILTER (WHERE other = CO_PROVA) OVER (PARTITION BY NU_INSCRICAO, area) AS own,
         row_number() OVER (PARTITION BY NU_INSCRICAO, area ORDER BY n DESC, other) AS place
  FROM tried)
SELECT NU_INSCRICAO, area, CO_PROVA, CAST(own AS INTEGER) AS n_correct, other AS best_prova,
       CAST(n AS INTEGER) AS n_correct_best
FROM ranked WHERE place = 1 AND n > own
"""
