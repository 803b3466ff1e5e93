"""Approximate and sampling jobs checked against exact brute-force answers."""

from __future__ import annotations

import math

import duckdb

from examlake.plans import estimates, analytics

CURRENT = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO ORDER BY loaded_at DESC, source_file DESC) rn
               FROM '{d}/exam_records.parquet' WHERE NU_INSCRICAO IS NOT NULL) WHERE rn = 1"""


def test_distinct_counts_within_five_percent(spark, sf001):
    exact = dict(
        (((s, y), n) for s, y, n in duckdb.sql(
            f"""SELECT upper(trim(SG_UF_PROVA)), NU_ANO, count(DISTINCT NU_INSCRICAO)
                FROM '{sf001}/exam_records.parquet' WHERE SG_UF_PROVA IS NOT NULL GROUP BY 1, 2""").fetchall())
    )
    got = {(r.state, r.NU_ANO): r.approx_distinct for r in estimates.distinct_candidates_approx_job(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approximate_quantiles_meet_the_rank_bound(spark, sf001):
    scores = duckdb.sql(
        f"""WITH c AS ({CURRENT.format(d=sf001)})
        SELECT NU_ANO, 'MT' AS area, NU_NOTA_MT AS s FROM c WHERE TP_PRESENCA_MT = 1 AND NU_NOTA_MT IS NOT NULL
        UNION ALL SELECT NU_ANO, 'CN', NU_NOTA_CN FROM c WHERE TP_PRESENCA_CN = 1 AND NU_NOTA_CN IS NOT NULL
        UNION ALL SELECT NU_ANO, 'CH', NU_NOTA_CH FROM c WHERE TP_PRESENCA_CH = 1 AND NU_NOTA_CH IS NOT NULL
        UNION ALL SELECT NU_ANO, 'LC', NU_NOTA_LC FROM c WHERE TP_PRESENCA_LC = 1 AND NU_NOTA_LC IS NOT NULL"""
    ).df()
    groups = {k: sorted(g.s) for k, g in scores.groupby(["NU_ANO", "area"])}
    rows = analytics.score_quantiles_approx_job(spark, sf001).collect()
    assert len(rows) == 5 * len(groups)
    for r in rows:
        values = groups[(r.NU_ANO, r.area)]
        n = len(values)
        assert r.n == n and r.value in values
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        assert lo <= r.quantile * n + 0.01 * n and hi >= r.quantile * n - 0.01 * n


def test_stratified_sample_laws(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = estimates.stratified_sample_job(spark, d).toPandas()
    assert got.NU_INSCRICAO.is_unique
    current = duckdb.sql(
        f"SELECT NU_INSCRICAO, upper(trim(SG_UF_PROVA)) AS state, NU_NOTA_MT FROM ({CURRENT.format(d=d)}) WHERE SG_UF_PROVA IS NOT NULL"
    ).df()
    merged = got.merge(current, on="NU_INSCRICAO", suffixes=("", "_c"))
    assert len(merged) == len(got)
    assert (merged.state == merged.state_c).all()
    assert ((merged.NU_NOTA_MT == merged.NU_NOTA_MT_c) | (merged.NU_NOTA_MT.isna() & merged.NU_NOTA_MT_c.isna())).all()
    sizes = current.groupby("state").size()
    kept = got.groupby("state").size().reindex(sizes.index, fill_value=0)
    for state, n in sizes.items():
        assert abs(kept[state] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    again = estimates.stratified_sample_job(spark, d).toPandas()
    assert set(again.NU_INSCRICAO) == set(got.NU_INSCRICAO)
