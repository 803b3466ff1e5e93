"""Streams over small made-up deliveries, compared with the batch answers over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from examlake.operators import aggregates as agg
from examlake.operators.records import current_records
from examlake.sources.lake import scratch_lake
from examlake.streaming import loads, profile

SCHEMA = (
    "NU_INSCRICAO long, SG_UF_PROVA string, TP_FAIXA_ETARIA int, TP_SEXO string, NU_NOTA_MT double, "
    "NU_NOTA_CN double, NU_NOTA_CH double, NU_NOTA_LC double, source_file string, loaded_at timestamp"
)


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 1, day, hour)


# Made-up deliveries: re-deliveries, a later correction that moves a registration to another state, an older version
# arriving after a newer one, NULL states, lower-case codes and a NULL id.
DELIVERIES = [
    [
        (1, "SP", 3, "M", 500.0, 400.0, None, 450.0, "a.csv", _t(1)),
        (2, "SP", 4, "F", 600.0, None, 550.0, 500.0, "a.csv", _t(1)),
        (3, "RJ", 5, "F", 0.0, 300.0, 310.0, 320.0, "a.csv", _t(1)),
        (4, None, 6, "M", 700.0, 700.0, 700.0, 700.0, "a.csv", _t(1)),
        (None, "SP", 2, "M", 100.0, 100.0, 100.0, 100.0, "a.csv", _t(1)),
    ],
    [
        (1, "RJ", 3, "M", 520.0, 410.0, 430.0, 455.0, "b.csv", _t(2)),
        (2, "SP", 4, "F", 600.0, None, 550.0, 500.0, "a.csv", _t(1)),
        (5, "RJ", 7, "m", 480.0, 470.0, 460.0, 450.0, "b.csv", _t(2, 5)),
        (6, "SP", 8, "F", None, None, None, None, "b.csv", _t(2, 5)),
    ],
    [
        (1, "SP", 3, "M", 510.0, 405.0, 420.0, 452.0, "a2.csv", _t(1, 12)),
        (3, "RJ", 5, "F", 10.0, 300.0, 310.0, 320.0, "c.csv", _t(3)),
        (7, "SP", 9, "M", 650.0, 640.0, 630.0, 620.0, "c.csv", _t(3)),
    ],
]


def _deliver(spark, root: str):
    for k, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/{k:04d}")
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/*")


def _all_rows(spark):
    return spark.createDataFrame([r for rows in DELIVERIES for r in rows], SCHEMA)


def _close(a, b) -> bool:
    return all(abs(x - y) < 1e-9 if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b))


def test_streaming_profile_equals_batch_profile_of_current_records(spark):
    lake = scratch_lake(spark, "stream-profile-test")
    stream = _deliver(spark, lake.uri("landing", "arrivals"))
    got = sorted(
        map(tuple, profile.stream_state_profile(stream, lake.uri("consumer", "totals"), lake.uri("processing", "ckpt")).collect())
    )
    want = sorted(map(tuple, agg.state_profile(current_records(_all_rows(spark))).collect()))
    assert len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))
    assert [r[0] for r in got] == ["RJ", "SP"]


def test_streaming_load_counts_equal_batch_counts(spark):
    lake = scratch_lake(spark, "stream-loads-test")
    stream = _deliver(spark, lake.uri("landing", "arrivals"))
    got = loads.stream_daily_load_counts(stream, lake.uri("consumer", "counts"), lake.uri("processing", "ckpt"))
    want = loads.daily_load_counts(_all_rows(spark))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.where(F.col("state").isNull()).count() == 1


def _stop_and_resume(monkeypatch, module, run):
    """Run a stream that stops after storing its second batch but before recording it, then run it again."""
    write, stored = module.write_batch, []

    def stopping(df, root, batch_id):
        write(df, root, batch_id)
        stored.append(batch_id)
        if len(stored) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(module, "write_batch", stopping)
    with pytest.raises(StreamingQueryException):
        run()
    result = run()
    assert stored[:3] == [0, 1, 1], "the batch that was not recorded runs again"
    return sorted(map(tuple, result.collect()), key=str)


def test_streaming_profile_resumes_after_a_stop(spark, monkeypatch):
    lake = scratch_lake(spark, "stream-profile-stop")
    stream = _deliver(spark, lake.uri("landing", "arrivals"))
    places = lake.uri("consumer", "totals"), lake.uri("processing", "ckpt")
    got = _stop_and_resume(monkeypatch, profile, lambda: profile.stream_state_profile(stream, *places))
    want = sorted(map(tuple, agg.state_profile(current_records(_all_rows(spark))).collect()), key=str)
    assert len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def test_streaming_load_counts_resume_after_a_stop(spark, monkeypatch):
    lake = scratch_lake(spark, "stream-loads-stop")
    stream = _deliver(spark, lake.uri("landing", "arrivals"))
    places = lake.uri("consumer", "counts"), lake.uri("processing", "ckpt")
    got = _stop_and_resume(monkeypatch, loads, lambda: loads.stream_daily_load_counts(stream, *places))
    assert got == sorted(map(tuple, loads.daily_load_counts(_all_rows(spark)).collect()), key=str)


REVISION_SCHEMA = "revision_id long, NU_INSCRICAO long, SG_AREA string, NU_NOTA_NOVA double, revised_at timestamp, motivo string"

# Made-up revision messages: out of time order, re-sent whole, a tie on revised_at, one older than its record,
# one for an unknown registration, an annulment and an area with stray case and blanks.
MESSAGES = [
    [
        (10, 1, "MT", 530.0, _t(5), "recount"),
        (11, 2, " ch", 560.0, _t(6), "appeal"),
        (12, 99, "MT", 100.0, _t(6), "unknown registration"),
    ],
    [
        (13, 1, "MT", 525.0, _t(4), "older message arriving late"),
        (10, 1, "MT", 530.0, _t(5), "recount"),
        (14, 3, "REDACAO", None, _t(7), "annulled"),
    ],
    [
        (15, 2, "CH", 570.0, _t(6), "same time, higher id"),
        (16, 3, "LC", 330.0, _t(1), "before the record was loaded"),
        (17, 7, "xx", 1.0, _t(9), "unknown area"),
    ],
]


def test_streaming_revisions_equal_batch_revisions(spark):
    from examlake.operators.revisions import revised_scores
    from examlake.streaming import revisions as stream_revisions

    records = spark.createDataFrame([r for rows in DELIVERIES for r in rows], SCHEMA).withColumn(
        "NU_NOTA_REDACAO", F.lit(800.0)
    )
    current = current_records(records)
    lake = scratch_lake(spark, "stream-revisions-test")
    root = lake.uri("landing", "revisions")
    for k, rows in enumerate(MESSAGES):
        spark.createDataFrame(rows, REVISION_SCHEMA).coalesce(1).write.parquet(f"{root}/{k:04d}")
    feed = spark.readStream.schema(REVISION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/*")
    got = stream_revisions.stream_revision_upsert(
        feed, current, lake.uri("processing", "winners"), lake.uri("processing", "ckpt")
    )
    want = revised_scores(current, spark.createDataFrame([m for rows in MESSAGES for m in rows], REVISION_SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    by_id = {r.NU_INSCRICAO: r for r in got.collect()}
    assert by_id[1].NU_NOTA_MT == 530.0 and by_id[2].NU_NOTA_CH == 570.0
    assert by_id[3].NU_NOTA_REDACAO is None and by_id[3].NU_NOTA_LC == 320.0


def test_streaming_revisions_resume_after_a_stop(spark, monkeypatch):
    from examlake.operators.revisions import revised_scores
    from examlake.streaming import revisions as stream_revisions

    current = current_records(_all_rows(spark).withColumn("NU_NOTA_REDACAO", F.lit(800.0)))
    lake = scratch_lake(spark, "stream-revisions-stop")
    root = lake.uri("landing", "revisions")
    for k, rows in enumerate(MESSAGES):
        spark.createDataFrame(rows, REVISION_SCHEMA).coalesce(1).write.parquet(f"{root}/{k:04d}")
    feed = spark.readStream.schema(REVISION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/*")
    places = lake.uri("processing", "winners"), lake.uri("processing", "ckpt")
    got = _stop_and_resume(
        monkeypatch, stream_revisions, lambda: stream_revisions.stream_revision_upsert(feed, current, *places)
    )
    want = revised_scores(current, spark.createDataFrame([m for rows in MESSAGES for m in rows], REVISION_SCHEMA))
    assert got == sorted(map(tuple, want.collect()), key=str)


# Made-up delivery files in the landing layout, with the awkward cases a sender produces.
HEADER = (
    "NU_INSCRICAO;NU_ANO;TP_FAIXA_ETARIA;TP_SEXO;CO_MUNICIPIO_PROVA;NO_MUNICIPIO_PROVA;SG_UF_PROVA;TP_PRESENCA_CN;"
    "TP_PRESENCA_CH;TP_PRESENCA_LC;TP_PRESENCA_MT;NU_NOTA_CN;NU_NOTA_CH;NU_NOTA_LC;NU_NOTA_MT;NU_NOTA_REDACAO;Q006"
)
FIRST_FILE = (
    "﻿" + HEADER + "\r\n"
    "240000000001;2023;5;M;3550308;\"São Paulo; Centro\";SP;1;1;1;1;500.1;600.2;550.3;700.4;800;B\r\n"
    "\r\n"
    + HEADER + "\r\n"
    "240000000002;2023;6;F;3550308;SAO PAULO;sp ;1;1;1;1;n/a;600;550;700;;C\r\n"
    "240000000003;2023;7\r\n"
).encode("utf-8")
SECOND_FILE = (
    HEADER.replace("TP_SEXO;CO_MUNICIPIO_PROVA", "CO_MUNICIPIO_PROVA;TP_SEXO") + "\n"
    "0240000000004;2023;8;3304557;F;Niterói;RJ;1;1;1;1;500,5;600,5;550,5;700,5;640,0;D;extra\n"
).encode("latin-1")


def test_file_ingest_stream_equals_batch_parse(spark, tmp_path):
    from examlake.sources import landing
    from examlake.streaming import ingest

    root = tmp_path / "landing"
    (root / "2023").mkdir(parents=True)
    manifest = spark.createDataFrame(
        [("2023/one.csv", _t(1), "UTF-8", ";", 3), ("2023/two.csv", _t(2), "ISO-8859-1", ";", 1)],
        "source_file string, delivered_at timestamp, encoding string, delimiter string, declared_rows bigint",
    )
    lake = scratch_lake(spark, "file-ingest-test")

    def run():
        ingest.start_incremental_ingest(
            ingest.delivered_file_stream(spark, str(root)), manifest, lake.uri("processing", "candidates"),
            lake.uri("processing", "quarantine"), lake.uri("processing", "ckpt"), files_root=str(root),
        ).awaitTermination()

    (root / "2023" / "one.csv").write_bytes(FIRST_FILE)
    run()
    (root / "2023" / "two.csv").write_bytes(SECOND_FILE)
    run()
    got = ingest.ingested(spark, lake.uri("processing", "candidates"))
    want = landing.typed_candidates(landing.lines_from_files(spark, str(root), manifest), manifest)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    rows = {r.NU_INSCRICAO: r for r in got.collect()}
    assert set(rows) == {240000000001, 240000000002, 240000000003, 240000000004}
    assert rows[240000000001].NO_MUNICIPIO_PROVA == "São Paulo; Centro"
    assert rows[240000000002].NU_NOTA_CN is None and rows[240000000002].SG_UF_PROVA == "sp "
    assert rows[240000000003].TP_SEXO is None
    assert rows[240000000004].TP_SEXO == "F" and rows[240000000004].NU_NOTA_CN == 500.5
    assert rows[240000000004].NO_MUNICIPIO_PROVA == "Niterói"


def test_many_small_files_are_ingested_in_one_batch(spark, tmp_path):
    from examlake.streaming import ingest

    root = tmp_path / "landing"
    root.mkdir()
    for n in range(5):
        (root / f"{n}.csv").write_bytes(FIRST_FILE)
    schema = "source_file string, delivered_at timestamp, encoding string, delimiter string, declared_rows bigint"
    lake = scratch_lake(spark, "small-files-test")
    target = lake.uri("processing", "candidates")
    ingest.start_incremental_ingest(
        ingest.delivered_file_stream(spark, str(root)), spark.createDataFrame([], schema), target,
        lake.uri("processing", "quarantine"), lake.uri("processing", "ckpt"), files_root=str(root),
    ).awaitTermination()
    batches = spark.read.parquet(target)
    assert batches.select("source_file").distinct().count() == 5 and batches.count() == 15
    assert batches.select("batch_id").distinct().count() == 1
