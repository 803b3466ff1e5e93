"""Datasets of differing types read together, and copies compared with what was written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from examlake.sources import files


def test_datasets_with_narrow_and_wide_numbers_read_as_one_table(spark, tmp_path):
    years = [str(tmp_path / name) for name in ("a", "b", "c")]
    spark.createDataFrame([(1, 1.5, 7)], "id int, score float, band int").write.parquet(years[0])
    spark.createDataFrame([(2**40, 2.25, "x")], "id long, score double, place string").write.parquet(years[1])
    spark.createDataFrame([("3", 1.0)], "id string, score double").write.parquet(years[2])
    both = files.read_widened(spark, years[:2])
    assert both.schema.simpleString() == "struct<id:bigint,score:double,band:int,place:string>"
    assert sorted(map(tuple, both.collect())) == [(1, 1.5, 7, None), (2**40, 2.25, None, "x")]
    with pytest.raises(files.ConflictingTypesError, match="id is"):
        files.read_widened(spark, years)


def test_a_copy_with_one_changed_value_is_refused(spark, tmp_path, monkeypatch):
    rows = [(1, "a", None), (2, None, 0.5), (2, None, 0.5), (None, None, None)]
    df = spark.createDataFrame(rows, "id int, name string, score double")
    copy = files.copy_checked(df.repartition(3), str(tmp_path / "whole"))
    assert sorted(map(tuple, copy.collect()), key=str) == sorted(rows, key=str)
    assert files.copy_checked(df.limit(0), str(tmp_path / "empty")).count() == 0

    write = files.write_parquet
    for column, value in (("score", 0.25), ("name", "b"), ("id", 3)):
        damaged = F.when(F.col("name") == "a", F.lit(value)).otherwise(F.col(column))
        monkeypatch.setattr(files, "write_parquet", lambda df, uri: write(df.withColumn(column, damaged), uri))
        with pytest.raises(files.DamagedCopyError):
            files.copy_checked(df, str(tmp_path / f"changed_{column}"))
