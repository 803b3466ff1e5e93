"""School rankings and copied answer sheets, with expected values worked out by hand; all rows are made up."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from examlake.operators import items, places
from examlake.schema import AREAS, answers, booklet, presence, score

# Mean score of schools 1 to 12 per year: two schools share rank ten in 2023, school 12 stands out in 2022.
MEANS = {
    2023: [600, 599, 598, 597, 596, 595, 594, 593, 592, 590, 590, 580],
    2022: [500] * 11 + [900],
}


@pytest.fixture(scope="module")
def ranked(spark):
    rows = [(year, k + 1, float(mean + spread)) for year, means in MEANS.items() for k, mean in enumerate(means)
            for spread in (-5, 5) * 5]
    rows += [(2023, 13, 1000.0)] * 9  # too few candidates to be ranked
    current = spark.createDataFrame(rows, "NU_ANO int, CO_ESCOLA long, s double").withColumn(
        "NU_INSCRICAO", F.monotonically_increasing_id()
    )
    current = current.select("*", *[F.lit(1).alias(presence(a)) for a in AREAS], *[F.col("s").alias(score(a)) for a in AREAS])
    schools = spark.range(1, 14).selectExpr(
        "id AS CO_ESCOLA", "concat('SCHOOL ', id) AS NO_ESCOLA", "1 AS CO_MUNICIPIO", "2 AS TP_DEPENDENCIA_ADM",
        "1 AS TP_LOCALIZACAO", "1 AS TP_SIT_FUNC",
    )
    towns = spark.createDataFrame([(1, "Town", 35, "SP", "Sudeste")], "CO_MUNICIPIO int, NO_MUNICIPIO string, CO_UF int, SG_UF string, NO_REGIAO string")
    return current, schools, towns


def test_schools_that_tie_share_a_rank(ranked):
    ranks = {r.CO_ESCOLA: (r.rank, r.mean_objective) for r in places.school_ranking(*ranked).where("NU_ANO = 2023").collect()}
    places_held = [*range(1, 10), 10, 10, 12]
    assert ranks == {k + 1: (place, MEANS[2023][k]) for k, place in enumerate(places_held)}
    top = places.top_schools(*ranked).where("NU_ANO = 2023").collect()
    assert sorted(r.CO_ESCOLA for r in top) == list(range(1, 12))


def test_only_the_school_that_stands_out_is_reported(ranked):
    (found,) = places.school_outliers(*ranked).collect()
    assert (found.NU_ANO, found.SG_UF, found.CO_ESCOLA) == (2022, "SP", 12)
    assert math.isclose(found.zscore, 11 / math.sqrt(12))


def test_identical_sheets_are_grouped_within_a_municipality(spark):
    same, blanks = "ABCDE" * 9, "A" * 40 + "....."
    sheets = [(3, 1, same), (1, 1, same), (2, 1, same), (4, 2, same), (5, 1, blanks), (6, 1, blanks)]
    sheets += [(7, 1, "A" * 39 + "......"), (8, 1, "A" * 39 + "......"), (9, None, same), (10, None, same), (11, 1, None)]
    current = spark.createDataFrame(sheets, "NU_INSCRICAO long, CO_MUNICIPIO_PROVA int, sheet string").select(
        "*", F.lit(2023).alias("NU_ANO"), F.col("sheet").alias(answers("CN")),
        *[F.lit(None).cast("string").alias(answers(a)) for a in AREAS if a != "CN"],
        *[F.lit(1).alias(name(a)) for a in AREAS for name in (booklet, presence)],
        *[F.lit(500.0).alias(score(a)) for a in AREAS],
    )
    groups = {r.TX_RESPOSTAS: (r.area, r.n_candidates, r.ids) for r in items.identical_answer_groups(current).collect()}
    assert groups == {same: ("CN", 3, [1, 2, 3]), blanks: ("CN", 2, [5, 6])}
