"""Whitening against NumPy on the same vectors, with unusable rows among them."""

from __future__ import annotations

import numpy as np
import pytest

from examlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component int"


def test_whitening_equals_a_local_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 32)
    monkeypatch.setattr(whitening, "BLOCK_COLUMNS", 4)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) + 3).astype(np.float32)
    vectors[7] = vectors[8]
    unusable = [None, [], [1.0], [None] * 10, [float("nan")] * 10, [float("inf")] + [1.0] * 9]
    rows = [*vectors.tolist(), *unusable]
    df = spark.createDataFrame([(i, v, "a", 0) for i, v in enumerate(rows)], SCHEMA).repartition(5)
    found = whitening.whiten(df, components=4).collect()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    variances, directions = np.linalg.eigh(covariance)
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 4 * len(x)
    for k in range(1, 5):
        own = sorted((r for r in found if r.component == k), key=lambda r: r.id)
        assert [r.id for r in own] == list(range(len(x)))
        assert [int(r.deviation) for r in own] == deviations.tolist()
        expected = centred @ directions[:, -k] / np.sqrt(variances[-k])
        values = np.array([r.whitened for r in own])
        assert np.allclose(values, expected * np.sign(values @ expected), atol=1e-8)
        assert {r.n for r in own} == {len(x)}
        assert own[0].explained == pytest.approx(variances[-k] / np.trace(covariance))
        assert own[0].identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "a", 0) for i in range(3)], SCHEMA)
    assert whitening.whiten(same).collect() == []
    assert whitening.whiten(same.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0], "a", 0) for i in range(3)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
