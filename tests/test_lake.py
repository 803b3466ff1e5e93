"""Zones, shared folders and the size-checked broadcast."""

from __future__ import annotations

import pytest

from examlake.operators.joins import dimension
from examlake.plans.refresh import refresh
from examlake.sources.lake import Lake, scratch_lake, shared_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lake_addresses_each_zone():
    lake = Lake.under("s3a://bucket/lake/")
    assert lake.uri("landing", "candidatos/2023") == "s3a://bucket/lake/landing/candidatos/2023"
    assert lake.uri("consumer", "/state_profile/") == "s3a://bucket/lake/consumer/state_profile"
    with pytest.raises(ValueError):
        lake.uri("raw", "x")


def test_scratch_lakes_are_fresh_and_below_the_shared_folder(spark):
    a, b = scratch_lake(spark, "job"), scratch_lake(spark, "job")
    assert a != b
    assert a.processing.startswith(shared_dir(spark))


def test_dimension_broadcasts_only_within_its_bound(spark):
    facts = spark.range(100_000).withColumnRenamed("id", "k")
    small = spark.range(50).withColumnRenamed("id", "k")
    with_hint = facts.join(dimension(small, max_rows=50), "k")
    assert "BroadcastHashJoin" in _plan(with_hint)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        without = facts.join(dimension(small, max_rows=49), "k")
        assert "BroadcastHashJoin" not in _plan(without)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_refresh_rejects_unknown_steps(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    manifest = spark.read.parquet(f"{sf001}/landing_manifest.parquet")
    with pytest.raises(ValueError):
        refresh(spark, scratch_lake(spark, "refresh"), lines, manifest, until="no_such_step")


def test_bucketed_current_records_are_not_shuffled_again(spark, sf001):
    import re

    from examlake.operators.revisions import apply_revisions
    from examlake.plans.records import dedup_latest_records_job

    current = dedup_latest_records_job(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/score_revisions.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(apply_revisions(current, feed))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


# Made-up deliveries: one candidate of each sex in one state, with one score.
def _deliver(spark, path, score):
    header = "NU_INSCRICAO;TP_FAIXA_ETARIA;TP_SEXO;SG_UF_PROVA;NU_NOTA_MT"
    texts = [header, f"1;3;F;SP;{score}", f"2;3;M;SP;{score}"]
    rows = [("f.csv", n, bytearray(text.encode())) for n, text in enumerate(texts, 1)]
    spark.createDataFrame(rows, "source_file string, line_no int, raw binary").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_refresh_publishes_the_delivery_it_was_given(spark, tmp_path):
    manifest_path = str(tmp_path / "manifest")
    spark.createDataFrame([("f.csv", "UTF-8")], "source_file string, encoding string").write.parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    lake = Lake.under(str(tmp_path / "lake"))
    a, b = _deliver(spark, str(tmp_path / "a"), 100), _deliver(spark, str(tmp_path / "b"), 200)

    def published():
        return [r.med_mt for r in spark.table("examlake_lake.state_profile").collect()]

    refresh(spark, lake, a, manifest)
    assert published() == [100.0]
    refresh(spark, lake, b, manifest, until="masked_extract")
    assert published() == [100.0]  # the stopped run has not touched the published version
    refresh(spark, lake, a, manifest)
    assert published() == [100.0]
    refresh(spark, lake, b, manifest)
    assert published() == [200.0]
    refresh(spark, lake, a, manifest)
    assert published() == [100.0]
    replaced = _deliver(spark, str(tmp_path / "a"), 300)
    refresh(spark, lake, replaced, manifest)
    assert published() == [300.0]
    kept = sorted(p.name for p in (tmp_path / "lake" / "consumer" / "versions").iterdir())
    assert kept == ["a", "b"]  # however many refreshes
