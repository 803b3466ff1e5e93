"""Records delivered in several versions with the same load time and file."""

from __future__ import annotations

from examlake.plans import analytics
from examlake.schema import AREAS, presence, score


def test_tied_versions_keep_their_rank_and_standard_score(spark, tmp_path):
    """Each candidate has two tied versions with scores of their own; made up for the test."""
    sat = [f"1 AS {presence(a)}" for a in AREAS] + [f"double(id * 2 + version) AS {score(a)}" for a in AREAS]
    versions = spark.range(300).crossJoin(spark.range(2).withColumnRenamed("id", "version"))
    rows = versions.selectExpr(
        "id AS NU_INSCRICAO", "2023 AS NU_ANO", *sat,
        "timestamp'2023-05-01' AS loaded_at", "'a.csv' AS source_file",
    )
    rows.repartition(7).write.parquet(str(tmp_path / "exam_records.parquet"))
    ranks = analytics.candidate_percentile_rank_job(spark, str(tmp_path)).collect()
    standard = analytics.score_zscore_job(spark, str(tmp_path)).collect()
    assert len(ranks) == len(standard) == 300 * len(AREAS)
    assert {row[:4] for row in map(tuple, ranks)} == {row[:4] for row in map(tuple, standard)}
