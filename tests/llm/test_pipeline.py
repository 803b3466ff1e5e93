"""The staged corpus job on a small corpus with odd rows, stopped and run again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Made-up texts.
PROSE = """The river winds past seven mills before it reaches the sea near the old harbour.
In spring the water rises, and the people of the village move their boats to higher ground.
Nobody remembers when the first bridge was built, but the stones still carry the marks of the masons.
Children fish there in the evening while their parents talk about the weather and the price of grain."""


def test_stages_on_odd_rows(spark, data_root, tmp_path, monkeypatch):
    source, tables, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "in"), str(tmp_path / "out")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    texts = [(10_001, PROSE), (10_002, PROSE), (10_003, PROSE), (10_003, PROSE), (10_004, ""), (10_005, None), (10_006, " \n\t")]
    odd = spark.createDataFrame(texts, "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    docs = docs.select("*", *[F.lit(1).alias(name) for name in ("id", "twin", "n_same", "row", "found", "doc")])
    docs.write.parquet(f"{tables}/documents.parquet")

    stages, ran = corpus_pipeline.STAGES, []

    def stopping(spark, docs, sf_dir):
        raise RuntimeError("stopped")

    def counted(name, stage):
        return name, lambda *args: ran.append(name) or stage(*args)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("decontamination", stopping), stages[4]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stage) for stage in stages])
    tokens = corpus_pipeline.run(spark, tables, folder)
    assert ran == ["decontamination", "token encoding"]
    found = tokens.collect()
    assert found and min(r.n_tokens for r in found) > 0
    assert [r.doc_id for r in found if r.doc_id > 10_000] == [10_001]
    for number in range(4):
        assert spark.read.parquet(f"{folder}/{number}").columns == docs.columns
