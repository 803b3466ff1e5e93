"""Sources, sinks and the catalog on small tables built here, including the golden example."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from examlake.operators import aggregates as agg
from examlake.operators.extracts import masked_extract
from examlake.sources import landing
from examlake.sources.catalog import publish
from examlake.sources.files import (
    OverlappingWriteError,
    read_csv,
    read_parquet,
    schema_table,
    write_parquet,
)

# A ten-row delivery with hand-computed expectations; every value is made up.
GOLDEN_CSV = """NU_INSCRICAO;TP_FAIXA_ETARIA;TP_SEXO;SG_UF_PROVA;NU_NOTA_CN;NU_NOTA_CH;NU_NOTA_LC;NU_NOTA_MT;EXTRA
210001234567;2;M;SP;500.0;600.0;550.0;700.0;a
210001239999;4;F;SP;400.0;500.0;450.0;;"b;c"
210056780001;9;F;SP;;;;0.0;
210011110002;;;SP;600.0;430.0;560.0;500.0;
210022220003;3;M;RJ;;520.5;480.0;610.0;
210033330004;6;F;RJ;;480.0;500.0;590.0;
210044440005;3;m;RJ;;;;;
210055550006;1;F;AC;450.0;460.0;470.0;480.0;
123456;7;M;;300.0;310.0;320.0;330.0;
;8;F;;400.0;410.0;420.0;430.0;
"""


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="examlake-test-")


@pytest.fixture()
def golden(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    return read_csv(spark, folder)


def test_golden_schema_is_inferred(spark, golden):
    types = {r.name: r.type for r in schema_table(spark, golden).collect()}
    assert types["NU_INSCRICAO"] in ("bigint", "int")
    assert types["NU_NOTA_MT"] == "double"
    assert types["TP_SEXO"] == "string"
    assert golden.count() == 10


def test_golden_masked_extract(golden):
    got = {(r.NU_INSCRICAO, r.inscricao_oculta) for r in masked_extract(golden).collect()}
    assert (210001234567, "*****0123***") in got
    assert (210056780001, "*****5678***") in got
    assert (123456, "*****56***") in got
    assert (None, None) in got


def test_golden_state_summaries(golden):
    age = {r.SG_UF_PROVA: r.med_nu_idade for r in agg.state_age_band_mean(golden).collect()}
    assert age == {"SP": 5.0, "RJ": 4.0, "AC": 1.0, None: 7.5}
    sex = {r.SG_UF_PROVA: (r.count_m, r.count_f) for r in agg.state_sex_counts(golden).collect()}
    assert sex == {"SP": (1, 2), "RJ": (1, 1)}
    scores = {r.SG_UF_PROVA: tuple(r)[1:] for r in agg.state_score_means(golden).collect()}
    assert scores == {
        "SP": (400.0, 500.0, 510.0, 520.0),
        "RJ": (600.0, None, 500.25, 490.0),
        "AC": (480.0, 450.0, 460.0, 470.0),
    }
    profile = [tuple(r) for r in agg.state_profile(golden).orderBy("SG_UF_PROVA", ascending=False).collect()]
    assert profile == [
        ("SP", 5.0, 1, 2, 400.0, 500.0, 510.0, 520.0),
        ("RJ", 4.0, 1, 1, 600.0, None, 500.25, 490.0),
    ]


def test_single_aggregate_equals_joined_summaries(golden):
    joined = agg.state_profile_from_summaries(
        agg.state_age_band_mean(golden), agg.state_sex_counts(golden), agg.state_score_means(golden)
    )
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, agg.state_profile(golden).collect()))


def test_state_profile_plan_has_one_scan_and_one_shuffle(spark, sf001):
    df = agg.state_profile(spark.read.parquet(f"{sf001}/exam_records.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan parquet") == 1


def test_overwrite_replaces_and_refuses_own_source(spark, scratch):
    uri = os.path.join(scratch, "ds")
    write_parquet(spark.range(5), uri)
    write_parquet(spark.range(3).withColumnRenamed("id", "x"), uri)
    assert sorted(r.x for r in read_parquet(spark, uri).collect()) == [0, 1, 2]
    with pytest.raises(OverlappingWriteError):
        write_parquet(read_parquet(spark, uri).withColumn("y", F.lit(1)), uri)
    assert read_parquet(spark, uri).count() == 3


def test_own_source_is_known_by_any_name(spark, tmp_path):
    spaced = f"{tmp_path}/a folder"
    spark.range(3).write.parquet(spaced)
    with pytest.raises(OverlappingWriteError):
        write_parquet(spark.read.parquet(spaced), spaced)
    relative = os.path.relpath(spaced)
    with pytest.raises(OverlappingWriteError):
        write_parquet(spark.read.parquet(spaced), relative)
    assert spark.read.parquet(spaced).count() == 3


def test_empty_overwrite_keeps_schema(spark, scratch):
    uri = os.path.join(scratch, "empty")
    write_parquet(spark.range(0).withColumn("s", F.lit("a")), uri)
    back = read_parquet(spark, uri)
    assert back.count() == 0 and back.columns == ["id", "s"]


def test_merge_schemas_adds_columns_and_rejects_conflicts(spark, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    write_parquet(spark.createDataFrame([(1,)], "x int"), a)
    write_parquet(spark.createDataFrame([(2, "v")], "x int, y string"), b)
    merged = read_parquet(spark, [a, b], merge_schema=True)
    assert sorted(merged.columns) == ["x", "y"]
    assert sorted((r.x, r.y) for r in merged.collect()) == [(1, None), (2, "v")]
    c = os.path.join(scratch, "c")
    write_parquet(spark.createDataFrame([(3,)], "x bigint"), c)
    with pytest.raises(Exception):
        read_parquet(spark, [a, c], merge_schema=True).collect()


def test_republish_shows_new_columns_and_no_stale_rows(spark, scratch):
    uri = os.path.join(scratch, "consumer", "extract")
    write_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), uri)
    first = publish(spark, uri, "test_consumer", "extract", os.path.join(scratch, "catalog"))
    assert first.count() == 2
    write_parquet(spark.createDataFrame([(3, "c", 1.5)], "id long, v string, w double"), uri)
    again = publish(spark, uri, "test_consumer", "extract", os.path.join(scratch, "catalog"))
    assert again.columns == ["id", "v", "w"]
    assert [tuple(r) for r in spark.table("test_consumer.extract").collect()] == [(3, "c", 1.5)]


def test_failed_overwrite_is_reported(spark, scratch):
    from examlake.sources.files import DatasetLostError

    uri = os.path.join(scratch, "fails")
    write_parquet(spark.range(3), uri)
    failing = spark.range(3).withColumn("x", F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure"))))
    with pytest.raises(DatasetLostError):
        write_parquet(failing, uri)


def test_ingest_keeps_every_row_and_column(spark, scratch):
    from examlake.plans.ingest import ingest

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    out = ingest(spark, folder, os.path.join(scratch, "processing", "candidates"))
    assert out.count() == 10
    assert out.columns[-1] == "EXTRA" and len(out.columns) == 9
    assert sorted(r.EXTRA for r in out.collect() if r.EXTRA) == ["a", "b;c"]


def test_refresh_from_delivered_files(spark, data_root, tmp_path):
    import duckdb

    from examlake.plans import refresh as refresh_plan
    from examlake.sources.lake import Lake

    d = f"{data_root}/sf0.01"
    lake = Lake.under(str(tmp_path / "lake"))
    for name, line_no, raw in duckdb.sql(f"SELECT * FROM '{d}/landing_lines.parquet' ORDER BY 1, 2").fetchall():
        path = tmp_path / "lake" / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "ab") as f:
            f.write(bytes(raw))
    manifest = spark.read.parquet(f"{d}/landing_manifest.parquet")
    from_files = refresh_plan.refresh_landing_zone(spark, lake, manifest)["state_profile"]
    lines = spark.read.parquet(f"{d}/landing_lines.parquet")
    want = agg.state_profile(landing.typed_candidates(lines, manifest))
    got, expected = sorted(map(tuple, from_files.collect())), sorted(map(tuple, want.collect()))
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert all(
            math.isclose(x, y, rel_tol=1e-12) if isinstance(x, float) and isinstance(y, float) else x == y
            for x, y in zip(a, b)
        )


def test_command_line_ingest(spark, scratch, capsys):
    from examlake.__main__ import main

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    assert main(["ingest", folder, os.path.join(scratch, "out")]) == 0
    assert "wrote 10 rows" in capsys.readouterr().out
    assert read_parquet(spark, os.path.join(scratch, "out")).count() == 10
