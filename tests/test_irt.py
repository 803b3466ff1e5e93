"""Item-response estimates: abilities against fine integration, recovery of known items, laws of the fitted model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from examlake.operators import irt
from examlake.operators.records import current_records
from examlake.plans import items


def _simulated(n=6000, seed=3):
    """Made-up answers to one exam printed as two booklets, the second in reverse order."""
    rng = np.random.default_rng(seed)
    a, b, c = rng.uniform(0.8, 2.2, irt.ITEMS), rng.normal(0, 1, irt.ITEMS), rng.uniform(0.1, 0.3, irt.ITEMS)
    theta = rng.normal(0, 1, n)
    p = c + (1 - c) / (1 + np.exp(-a * (theta[:, None] - b)))
    right = rng.random(p.shape) < p
    booklet = np.where(np.arange(n) % 2, 2, 1)
    marks = ["".join("01"[int(v)] for v in (row if k == 1 else row[::-1])) for row, k in zip(right, booklet)]
    sheets = pd.DataFrame({
        "NU_INSCRICAO": np.arange(n), "area": "MT", "NU_ANO": 2023, "CO_PROVA": booklet.astype("int32"), "marks": marks,
    })
    item = np.arange(irt.ITEMS)
    positions = pd.DataFrame({
        "CO_PROVA": np.repeat([1, 2], irt.ITEMS),
        "item": np.tile(item + 1, 2),
        "key": np.concatenate([item, item[::-1]]).astype(str),
    })
    return sheets, positions, (a, b, c), theta


def test_calibration_recovers_known_items_and_has_settled(spark, tmp_path):
    made, positions, (a, b, c), theta = _simulated()
    spark.createDataFrame(made).repartition(4).write.parquet(str(tmp_path / "sheets"))
    sheets = spark.read.parquet(str(tmp_path / "sheets"))
    found = irt.calibrate(sheets, positions)
    one, two = found[found.CO_PROVA == 1], found[found.CO_PROVA == 2]
    assert np.allclose(one[["a", "b", "c"]], two[["a", "b", "c"]].iloc[::-1])
    assert np.corrcoef(one.b, b)[0, 1] > 0.98 and np.abs(one.b - b).mean() < 0.15
    assert np.corrcoef(one.a, a)[0, 1] > 0.8 and np.abs(one.c - c).mean() < 0.08
    scored = irt.abilities(sheets, found).toPandas().sort_values("NU_INSCRICAO")
    assert np.corrcoef(scored.theta, theta)[0, 1] > 0.9
    assert abs(scored.theta.mean()) < 0.05
    # The expected counts are a fixed point: fitting them again moves nothing.
    takers, right = irt.expected_counts(sheets, found)
    z = np.stack([np.log(one.a), one.b, np.log(one.c / (1 - one.c))], axis=1)
    both = [m[:irt.ITEMS] + m[irt.ITEMS:][::-1] for m in (takers, right)]
    assert np.abs(irt.fit_items(z, *both) - z).max() < 1e-3


def test_calibration_reports_that_it_has_not_settled(spark):
    made, positions, _, _ = _simulated(n=200)
    with pytest.raises(RuntimeError, match="still move"):
        irt.calibrate(spark.createDataFrame(made), positions, max_rounds=2)


def test_abilities_match_fine_integration():
    rng = np.random.default_rng(5)
    a, b, c = rng.uniform(0.5, 2.5, irt.ITEMS), rng.normal(0, 1, irt.ITEMS), rng.uniform(0.05, 0.3, irt.ITEMS)
    x = (rng.random((40, irt.ITEMS)) < 0.5).astype(float)
    x[0], x[1] = 1.0, 0.0  # an all-correct and an all-wrong sheet
    theta = irt.ability_weights(x, irt.chance_right(a, b, c)) @ irt.GRID
    fine = np.linspace(-8, 8, 4001)
    p = c[:, None] + (1 - c[:, None]) / (1 + np.exp(-a[:, None] * (fine - b[:, None])))
    for sheet, found in zip(x, theta):
        weight = np.exp((sheet[:, None] * np.log(p) + (1 - sheet[:, None]) * np.log(1 - p)).sum(axis=0) - fine**2 / 2)
        assert abs(found - (weight * fine).sum() / weight.sum()) < 1e-2


def test_stored_sheets_of_a_booklet_lie_together(spark, sf001):
    keys = spark.read.parquet(f"{sf001}/answer_keys.parquet")
    sheets = irt.response_sheets(current_records(spark.read.parquet(f"{sf001}/exam_records.parquet")), keys)
    for part in sheets.select("CO_PROVA").rdd.glom().collect():
        codes = [row.CO_PROVA for row in part]
        assert codes == sorted(codes)
