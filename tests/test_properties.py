"""Properties over random small tables: the single-pass profile equals the joined summaries."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from examlake.operators import aggregates as agg
from examlake.operators.extracts import masked_extract

STATES = st.sampled_from(["SP", "RJ", "sp", "SP ", None])
SEXES = st.sampled_from(["M", "F", "m", "f", None, "X"])
SCORE = st.one_of(st.none(), st.integers(0, 2000).map(lambda v: v / 2))
ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 10**12)),
    STATES,
    SEXES,
    st.one_of(st.none(), st.integers(1, 20)),
    SCORE,
    SCORE,
    SCORE,
    SCORE,
)
SCHEMA = (
    "NU_INSCRICAO long, SG_UF_PROVA string, TP_SEXO string, TP_FAIXA_ETARIA int, "
    "NU_NOTA_MT double, NU_NOTA_CN double, NU_NOTA_CH double, NU_NOTA_LC double"
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=40))
def test_single_pass_profile_equals_joined_summaries(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    single = sorted(map(tuple, agg.state_profile(df).collect()))
    joined = sorted(
        map(
            tuple,
            agg.state_profile_from_summaries(
                agg.state_age_band_mean(df), agg.state_sex_counts(df), agg.state_score_means(df)
            ).collect(),
        )
    )
    assert single == joined


def test_masked_extract_plan_has_no_shuffle(spark, sf001):
    df = masked_extract(spark.read.parquet(f"{sf001}/exam_records.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "ReadSchema: struct<NU_INSCRICAO:bigint,SG_UF_PROVA:string,NU_NOTA_MT:double>" in plan or (
        "NU_NOTA_CN" not in plan
    )
