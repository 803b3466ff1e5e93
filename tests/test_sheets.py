"""Answer sheets marked against keys: unusual marks, short sheets, and the best-fitting booklet."""

from __future__ import annotations

from examlake.operators import items
from examlake.schema import AREAS, answers, booklet, presence, score

KEY = "ABCDE" * 9
OTHER = "BCDEA" * 9


def _tables(spark, sheets):
    """Made-up candidates with one mathematics sheet each, and three keys of one exam."""
    kinds = [(booklet, "int"), (answers, "string"), (presence, "int"), (score, "double")]
    columns = ["NU_INSCRICAO long", "NU_ANO int", "CO_MUNICIPIO_PROVA int"]
    columns += [f"{name(area)} {kind}" for area in AREAS for name, kind in kinds]
    rows = [
        (n, 2023, 1, *[v for area in AREAS for v in ((code, text, 1, 500.0) if area == "MT" else (None,) * 4)])
        for n, (code, text) in enumerate(sheets)
    ]
    keys = [(3, "MT", 2023, "ROSA", OTHER), (1, "MT", 2023, "AZUL", KEY), (2, "MT", 2023, "CINZA", OTHER)]
    schema = "CO_PROVA int, SG_AREA string, NU_ANO int, TX_COR string, TX_GABARITO string"
    return spark.createDataFrame(rows, ", ".join(columns)), spark.createDataFrame(keys, schema)


def test_marks_count_only_where_the_key_has_them(spark):
    sheets = [(1, KEY), (1, "AB.*é"), (1, ""), (1, KEY + "A"), (1, OTHER)]
    found = items.objective_scoring(*_tables(spark, sheets)).orderBy("NU_INSCRICAO").collect()
    assert [row.n_correct for row in found] == [45, 2, 0, 45, 0]


def test_best_booklet_has_most_correct_marks_and_the_smallest_code(spark):
    sheets = [(1, KEY), (1, OTHER), (3, OTHER), (3, "ABC"), (1, "BéD"), (1, "")]
    found = items.wrong_booklets(*_tables(spark, sheets)).orderBy("NU_INSCRICAO").collect()
    assert [tuple(row) for row in found] == [(1, "MT", 1, 0, 2, 45), (3, "MT", 3, 0, 1, 3), (4, "MT", 1, 0, 2, 2)]


def test_sheets_are_marked_once(spark):
    """No filter on the result may mark every sheet a second time."""
    plan = items.wrong_booklets(*_tables(spark, [(1, KEY)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_correct_by_key(") == 1


def test_discrimination_by_hand(spark):
    sheets = [(1, KEY), (1, "A"), (1, "." + KEY[1:3])]
    found = {r["item"]: r.discrimination for r in items.item_discrimination(*_tables(spark, sheets)).collect()}
    assert abs(found[1] - 0.48266) < 1e-4 and abs(found[4] - 0.9998) < 1e-4 and len(found) == 45
    alone = items.item_discrimination(*_tables(spark, [(1, KEY)])).collect()
    assert all(r.discrimination is None for r in alone)
