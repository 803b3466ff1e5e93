"""Landing reports and the refresh, against plain-Python readings of the stored lines."""

from __future__ import annotations

import re
from collections import Counter

import duckdb

from examlake.operators import aggregates as agg
from examlake.plans import ingest, refresh
from examlake.sources import landing
from examlake.sources.tables import Tables
from examlake.schema import LANDING_NAMES
from tests.landing_reference import read_lines, scanned_rows


def _infer(values: list[str]) -> str:
    if not values:
        return "string"
    if all(re.fullmatch(r"-?[0-9]+", v) for v in values):
        if all(-(2**31) <= int(v) < 2**31 for v in values):
            return "int"
        if all(-(2**63) <= int(v) < 2**63 for v in values):
            return "bigint"
    if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in values):
        return "double"
    return "string"


def test_infer_schema_matches_plain_rule(spark, sf001):
    rows = [r for r, _ in scanned_rows(sf001)]
    want = {name: _infer([r[i] for r in rows if r[i] is not None]) for i, name in enumerate(LANDING_NAMES)}
    got = {r.name: (r.ordinal, r.type) for r in ingest.csv_infer_schema_job(spark, sf001).collect()}
    assert got == {n: (i + 1, want[n]) for i, n in enumerate(LANDING_NAMES)}


def test_manifest_reconciliation_matches_plain_counts(spark, sf001):
    parsed = Counter(r[-2] for r, _ in scanned_rows(sf001))
    landed = set(read_lines(sf001))
    declared = dict(duckdb.sql(f"SELECT source_file, declared_rows FROM '{sf001}/landing_manifest.parquet'").fetchall())
    got = {r.source_file: (r.declared_rows, r.parsed_rows, r.status) for r in ingest.manifest_reconciliation_job(spark, sf001).collect()}
    for f in landed | set(declared):
        d = declared.get(f)
        p = parsed.get(f, 0) if f in landed else None
        status = "missing" if p is None else "unannounced" if d is None else "count_mismatch" if d != p else "ok"
        assert got[f] == (d, p, status)
    assert len(got) == len(landed | set(declared))


def test_schema_drift_marks_the_common_header(spark, odd_dir):
    files = read_lines(odd_dir)
    headers = {f: lines[0][1].split(";") for f, lines in files.items()}
    common = Counter(";".join(h) for h in headers.values()).most_common()
    top = max(n for _, n in common)
    reference = min(h for h, n in common if n == top).split(";")
    got = {r.source_file: (r.n_columns, r.matches, r.reordered) for r in ingest.schema_drift_report_job(spark, odd_dir).collect()}
    for f, h in headers.items():
        reordered = h != reference and sorted(h) == sorted(reference) and len(set(h)) == len(h)
        assert got[f] == (len(h), h == reference, reordered)


def test_refresh_publishes_the_profile_of_converted_landing_rows(spark, sf001):
    t = Tables(spark, sf001)
    expected = sorted(map(tuple, agg.state_profile(landing.typed_candidates(t.landing_lines, t.landing_manifest)).collect()))
    first = sorted(map(tuple, refresh.lake_refresh_job(spark, sf001).collect()))
    assert first == expected


def test_second_refresh_leaves_identical_datasets(spark, sf001):
    from examlake.sources.lake import scratch_lake

    t = Tables(spark, sf001)
    lake = scratch_lake(spark, "refresh-twice")
    first = {k: sorted(map(tuple, v.collect()), key=str) for k, v in refresh.refresh(spark, lake, t.landing_lines, t.landing_manifest).items()}
    second = {k: sorted(map(tuple, v.collect()), key=str) for k, v in refresh.refresh(spark, lake, t.landing_lines, t.landing_manifest).items()}
    assert first.keys() == second.keys() == {
        "candidates", "state_summary", "uf_idade", "uf_sexo", "uf_notas", "masked_extract", "state_profile"
    }
    assert first == second
    assert sorted(map(tuple, spark.table("examlake_lake.state_profile").collect()), key=str) == first["state_profile"]


def test_schema_inference_on_odd_rows(spark, odd_dir):
    rows = [r for r, _ in scanned_rows(odd_dir)]
    want = {name: _infer([r[i] for r in rows if r[i] is not None]) for i, name in enumerate(LANDING_NAMES)}
    got = {r.name: r.type for r in ingest.csv_infer_schema_job(spark, odd_dir).collect()}
    assert got == want


def test_zone_roundtrip_is_the_masked_extract_of_converted_rows(spark, sf001):
    got = sorted(map(tuple, ingest.zone_roundtrip_job(spark, sf001).collect()), key=str)
    typed = [r for r, _ in scanned_rows(sf001, typed=True)]
    ids = LANDING_NAMES.index("NU_INSCRICAO")
    mt, uf = LANDING_NAMES.index("NU_NOTA_MT"), LANDING_NAMES.index("SG_UF_PROVA")
    want = sorted(
        ((r[ids], None if r[ids] is None else "*****" + str(r[ids])[4:8] + "***", r[mt], r[uf]) for r in typed), key=str
    )
    assert got == want


def test_new_delivery_merges_by_latest_version(spark, sf001):
    from datetime import timezone

    from examlake.plans import deliveries

    old = duckdb.sql(
        f"SELECT {', '.join(LANDING_NAMES)}, source_file, loaded_at FROM '{sf001}/exam_records.parquet'"
    ).fetchall()
    delivered = dict(duckdb.sql(f"SELECT source_file, delivered_at FROM '{sf001}/landing_manifest.parquet'").fetchall())
    new = [(*r[:-1], delivered.get(r[-2])) for r, _ in scanned_rows(sf001, typed=True)]
    best: dict[int, tuple] = {}

    def key(row):
        loaded = row[-1]
        return (loaded is not None, loaded.astimezone(timezone.utc) if loaded is not None else None, row[-2] or "")

    for row in [*old, *new]:
        if row[0] is None:
            continue
        if row[0] not in best or key(row) > key(best[row[0]]):
            best[row[0]] = row
    got = {r.NU_INSCRICAO: r for r in deliveries.append_new_delivery_job(spark, sf001).collect()}
    assert got.keys() == best.keys()
    for rid, row in best.items():
        assert got[rid].source_file == row[-2]
        assert got[rid].NU_NOTA_MT == row[LANDING_NAMES.index("NU_NOTA_MT")] or (
            got[rid].NU_NOTA_MT is None and row[LANDING_NAMES.index("NU_NOTA_MT")] is None
        )


def test_deliveries_merge_in_turn_and_count_once(spark, tmp_path, sf001):
    from examlake.plans.deliveries import append_delivery
    from examlake.sources.lake import Lake

    records, lines, manifest = (
        spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("exam_records", "landing_lines", "landing_manifest")
    )
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    half = lines.source_file.isin(files[: len(files) // 2])
    turns, once = Lake.under(str(tmp_path / "turns")), Lake.under(str(tmp_path / "once"))
    append_delivery(spark, turns, lines.where(half), manifest, records)
    append_delivery(spark, turns, lines.where(~half), manifest, records)
    got = append_delivery(spark, turns, lines.where(half), manifest, records)
    want = append_delivery(spark, once, lines, manifest, records)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert len(files) > 1 and want.count() > 0


def test_reload_replaces_one_year_and_keeps_it_when_the_delivery_is_bad(spark, tmp_path, sf001):
    import pytest
    from pyspark.sql import functions as F

    from examlake.plans.deliveries import YEARLY_RECORDS, reload_year
    from examlake.sources.lake import Lake

    lake = Lake.under(str(tmp_path / "lake"))
    stored = lake.uri("processing", YEARLY_RECORDS)
    records = spark.read.parquet(f"{sf001}/exam_records.parquet")
    records.write.partitionBy("NU_ANO").parquet(stored)
    names = spark.read.parquet(stored).columns
    # A made-up delivery of three candidates; the first name holds a separator, quotes and outer blanks.
    made = {"NU_INSCRICAO": ["1", "2", "3"], "NO_MUNICIPIO_PROVA": ['" a ""b"";c "', "d", ""], "NU_ANO": ["2022"] * 3}

    def deliver(name, made):
        lines = [";".join(names), *(";".join(made.get(c, [""] * 3)[i] for c in names) for i in range(3))]
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path / name)

    good = deliver("good.csv", made)
    for _ in range(2):
        reload_year(spark, lake, 2022, good)
        now = spark.read.parquet(stored)
        year = now.where("NU_ANO = 2022").orderBy("NU_INSCRICAO").collect()
        assert [r.NO_MUNICIPIO_PROVA for r in year] == [' a "b";c ', "d", None]
        assert now.where("NU_ANO != 2022").count() == records.where("NU_ANO != 2022").count()
    for name, change in (("year.csv", {"NU_ANO": ["2022", "2021", "2022"]}), ("id.csv", {"NU_INSCRICAO": ["1", "x", "3"]})):
        with pytest.raises(Exception):
            reload_year(spark, lake, 2022, deliver(name, made | change))
        assert spark.read.parquet(stored).where(F.col("NU_ANO") == 2022).count() == 3
