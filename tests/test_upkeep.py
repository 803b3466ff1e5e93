"""Releases, landing sync and erasure on small made-up datasets."""

from __future__ import annotations

import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from examlake.plans import erasure, refresh, sync
from examlake.sources.lake import Lake, scratch_lake
from examlake.sources.releases import Releases


def _files(folder: Path) -> dict[str, int]:
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("part-*.parquet")}


def _number(spark, n: int, **columns):
    return spark.range(3).select(F.lit(n).alias("n"), *[F.lit(v).alias(k) for k, v in columns.items()])


def test_releases_switch_together_and_keep_two_versions(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "r"), "test_releases", str(tmp_path / "db"))
    assert releases.kept() == []
    sizes = []
    for n in range(1, 5):
        releases.release(f"it's {n}", {"left": _number(spark, n), "right": _number(spark, n, other="x")})
        assert {r.n for r in releases.table("left").collect()} == {r.n for r in releases.table("right").collect()} == {n}
        sizes.append(len(_files(tmp_path / "r")))
    assert sizes[1] == sizes[-1]
    (label, place, published), (before, other, not_published) = releases.kept()
    assert (label, published, before, not_published) == ("it's 4", True, "it's 3", False)
    assert releases.read(place, "left").first().n == 4 and releases.read(other, "left").first().n == 3
    releases.release("5", {"left": _number(spark, 5, added=1.5), "right": _number(spark, 5)})
    assert releases.table("left").columns == ["n", "added"] and releases.table("right").columns == ["n"]


def test_a_failed_release_leaves_the_published_rows(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "r"), "test_failed", str(tmp_path / "db"))
    for n in (1, 2):
        releases.release(str(n), {"left": _number(spark, n), "right": _number(spark, n)})
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken"))).cast("int").alias("n"))
    with pytest.raises(Exception):
        releases.release("3", {"left": _number(spark, 3), "right": broken})
    assert {r.n for name in ("left", "right") for r in releases.table(name).collect()} == {2}
    assert [label for label, *_ in releases.kept()] == ["2"]


def test_readers_never_fail_or_see_two_versions(spark, tmp_path):
    """A read may last through one release, not two: the second one takes the place of what it reads."""
    releases = Releases(spark, str(tmp_path / "r"), "test_readers", str(tmp_path / "db"))
    releases.release("0", {"left": _number(spark, 0), "right": _number(spark, 0)})
    seen, failures, stop, idle = set(), [], threading.Event(), threading.Semaphore(0)

    def read():
        while not stop.is_set():
            try:
                both = spark.sql("SELECT n FROM test_readers.left UNION SELECT n FROM test_readers.right").collect()
                seen.add(tuple(sorted(r.n for r in both)))
            except Exception as exc:  # reported below, in the test's own thread
                failures.append(exc)
            idle.release()

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for n in range(1, 8):
            releases.release(str(n), {"left": _number(spark, n), "right": _number(spark, n)})
            while idle.acquire(blocking=False):
                pass
            idle.acquire()  # the read that was under way has ended
    finally:
        stop.set()
        reader.join()
    assert not failures
    assert len(seen) > 1 and all(len(versions) == 1 for versions in seen)


# Made-up delivery files.
HEADER = "NU_INSCRICAO;NU_ANO;SG_UF_PROVA"
ANNOUNCED = "source_file string, encoding string"


def test_landing_sync_converts_only_what_changed(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    zone = tmp_path / "landing"
    zone.mkdir()
    manifest = spark.createDataFrame([("b.csv", "ISO-8859-1")], ANNOUNCED)

    def write(name: str, *ids: int):
        (zone / name).write_text("\n".join([HEADER, *(f"{i};2023;SP" for i in ids)]))

    def synced() -> set:
        return {(r.source_file, r.NU_INSCRICAO, r.converted_in) for r in sync.sync_landing_zone(spark, lake, manifest).collect()}

    write("a.csv", 1, 2)
    write("b.csv", 3)
    write("c.csv", 4)
    assert synced() == {("a.csv", 1, 1), ("a.csv", 2, 1), ("b.csv", 3, 1), ("c.csv", 4, 1)}
    write("b.csv", 3, 33)
    write("d.csv", 5)
    (zone / "c.csv").rename(tmp_path / "withdrawn.csv")
    expected = {("a.csv", 1, 1), ("a.csv", 2, 1), ("b.csv", 3, 2), ("b.csv", 33, 2), ("d.csv", 5, 2)}
    before = _files(tmp_path / "processing" / "synced_candidates" / "rows")
    assert synced() == expected
    after = _files(tmp_path / "processing" / "synced_candidates" / "rows")
    assert before.items() < after.items()
    assert synced() == expected
    assert _files(tmp_path / "processing" / "synced_candidates" / "rows") == after
    (zone / "d.csv").rename(tmp_path / "withdrawn2.csv")
    assert synced() == {row for row in expected if row[0] != "d.csv"}
    manifest = spark.createDataFrame([("b.csv", "UTF-8")], ANNOUNCED)
    assert {run for name, _, run in synced() if name == "b.csv"} == {4}


def test_erasure_touches_only_the_files_that_hold_a_candidate(spark, sf001, tmp_path):
    lake = Lake.under(str(tmp_path))
    columns = ["NU_INSCRICAO", "SG_UF_PROVA", "TP_SEXO", "TP_FAIXA_ETARIA", *(f"NU_NOTA_{a}" for a in ("CN", "CH", "LC", "MT"))]
    records = spark.read.parquet(f"{sf001}/exam_records.parquet").select(*columns)
    gone = records.where("NU_INSCRICAO IS NOT NULL").first().NU_INSCRICAO
    lone = spark.createDataFrame([(5, "x"), (5, "y"), (None, "z")], "NU_INSCRICAO long, motivo string")
    erasure.store_by_registration(lake, erasure.RECORDS, records, parts=8)
    erasure.store_by_registration(lake, erasure.REVISIONS, lone, parts=8)
    refresh.release_records(spark, lake, records, "before")
    assert erasure.find_candidate(spark, lake, erasure.RECORDS, gone, parts=8).count() > 0
    requests = spark.createDataFrame([(gone,), (gone,), (5,), (6,), (None,)], "NU_INSCRICAO long")
    folder = tmp_path / "processing" / erasure.RECORDS
    before = _files(folder)
    found = {r.NU_INSCRICAO: (r.n_records, r.n_revisions) for r in erasure.erase_candidates(spark, lake, requests, parts=8).collect()}
    assert found == {gone: (records.where(F.col("NU_INSCRICAO") == gone).count(), 0), 5: (0, 2), 6: (0, 0)}
    after = _files(folder)
    assert len(before.items() & after.items()) == len(before) - 1
    left = spark.read.parquet(str(folder)).select(*columns)
    kept = records.where(~F.col("NU_INSCRICAO").eqNullSafe(gone))
    assert left.exceptAll(kept).isEmpty() and kept.exceptAll(left).isEmpty()
    assert spark.read.parquet(str(tmp_path / "processing" / erasure.REVISIONS)).collect()[0].motivo == "z"
    for place in "ab":
        extract = refresh.lake_releases(spark, lake).read(place, "masked_extract")
        assert extract.where(F.col("NU_INSCRICAO") == gone).isEmpty()
    again = erasure.erase_candidates(spark, lake, requests, parts=8)
    assert {(r.n_records, r.n_revisions) for r in again.collect()} == {(0, 0)}


def test_reading_before_any_release_is_an_error(spark):
    with pytest.raises(RuntimeError):
        refresh.released_profiles(spark, scratch_lake(spark, "no-release"))
