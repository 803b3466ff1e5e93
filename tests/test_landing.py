"""Landing-line reading against a plain-Python reading of the same stored lines."""

from __future__ import annotations

import math

import pytest

from examlake.sources.landing import decoded_lines, parse_value
from examlake.sources import landing
from examlake.sources.tables import Tables
from tests.landing_reference import scanned_rows


def _norm(row):
    return tuple(
        ("", "") if v is None or (isinstance(v, float) and math.isnan(v)) else (type(v).__name__, round(v, 6) if isinstance(v, float) else v)
        for v in row
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_plain_reading(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    t = Tables(spark, d)
    got = sorted(_norm(r) for r in landing.csv_scan(t.landing_lines, t.landing_manifest).collect())
    want = sorted(_norm(r) for r, _ in scanned_rows(d))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_matches_plain_reading(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    t = Tables(spark, d)
    got = sorted(_norm(r) for r in landing.typed_candidates(t.landing_lines, t.landing_manifest).collect())
    want = sorted(_norm(r) for r, _ in scanned_rows(d, typed=True))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_plain_reading(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    t = Tables(spark, d)
    got = sorted(
        (r.source_file, r.line_no, r.reason)
        for r in landing.quarantined_lines(t.landing_lines, t.landing_manifest).collect()
    )
    want = sorted((r[-2], r[-1], reason) for r, reason in scanned_rows(d) if reason)
    assert got == want


def test_delivered_files_read_as_the_stored_lines(spark, data_root, tmp_path):
    import duckdb

    d = f"{data_root}/odd"
    rows = duckdb.sql(f"SELECT source_file, line_no, raw FROM '{d}/landing_lines.parquet' ORDER BY 1, 2").fetchall()
    files: dict[str, list[bytes]] = {}
    for name, _, raw in rows:
        files.setdefault(name, []).append(bytes(raw))
    for name, lines in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"".join(lines))
    manifest = Tables(spark, d).landing_manifest
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = landing.lines_from_files(spark, str(tmp_path), manifest)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.source_file, r.line_no, bytes(r.raw)) for r in read.collect()) == sorted(
        (n, i, bytes(raw).removesuffix(b"\n").removeprefix(b"\xef\xbb\xbf")) for n, i, raw in rows
    )
    got = sorted(_norm(r) for r in landing.typed_candidates(read, manifest).collect())
    assert got == sorted(_norm(r) for r, _ in scanned_rows(d, typed=True))


# Made-up lines, the last one without a line end.
WIDE_LINES = ["nome;cidade", *(f"Ana {i};São João 😀 nº {i}" for i in range(300)), "", "fim;ção"]


@pytest.mark.parametrize(
    "announced, codec",
    [("UTF-16", "utf-16"), ("utf-16", "utf-16-be"), ("UTF-16LE", "utf-16-le"), ("UTF-32", "utf-32"), ("UTF-32BE", "utf-32-be")],
)
def test_wide_encodings_are_cut_and_numbered_over_splits(spark, tmp_path, announced, codec):
    (tmp_path / "in [1]").mkdir()
    (tmp_path / "in [1]" / "wide+%20.csv").write_bytes("\r\n".join(WIDE_LINES).encode(codec))
    (tmp_path / "plain.csv").write_bytes("a;b\nç;d\n".encode())
    manifest = spark.createDataFrame([("in [1]/wide+%20.csv", announced)], "source_file string, encoding string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = landing.lines_from_files(spark, str(tmp_path), manifest)
        assert lines.rdd.getNumPartitions() > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {(r.source_file, r.line_no): r.text for r in decoded_lines(lines, manifest).collect()}
    expected = {("in [1]/wide+%20.csv", i): text for i, text in enumerate(WIDE_LINES, 1)}
    assert found == expected | {("plain.csv", 1): "a;b", ("plain.csv", 2): "ç;d"}


@pytest.mark.parametrize(
    "announced, raw, text",
    [
        ("UTF-16LE", b"a\x00\x00\xd8b\x00\n", "a\ufffdb\ufffd"),
        ("UTF-16BE", b"\x00a\xdc\x00\xdc\x00\xd8\x3d\xde\x00", "a\ufffd\ufffd😀"),
        ("UTF-32LE", b"a\x00\x00\x00\x00\xd8\x00\x00\x00\x00\x11\x00b", "a\ufffd\ufffd\ufffd"),
    ],
)
def test_broken_wide_characters_are_replaced(spark, announced, raw, text):
    lines = spark.createDataFrame([("f", 1, bytearray(raw))], "source_file string, line_no int, raw binary")
    manifest = spark.createDataFrame([("f", announced)], "source_file string, encoding string")
    assert decoded_lines(lines, manifest).first().text == text


def test_stored_lines_take_the_byte_order_from_their_first_line(spark):
    rows = [("f", 1, bytearray("\ufeffé\n".encode("utf-16-le"))), ("f", 2, bytearray("è\n".encode("utf-16-le")))]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, raw binary")
    manifest = spark.createDataFrame([("f", "UTF-16")], "source_file string, encoding string")
    assert {r.line_no: r.text for r in decoded_lines(lines, manifest).collect()} == {1: "é", 2: "è"}


@pytest.mark.parametrize(
    "encoding, raw, text",
    [
        ("windows-1252", b"S\xe3o \x96 \x80", "São – €"),
        ("US-ASCII", b"S\xe3o", "S�o"),
        (None, "São".encode(), "São"),
    ],
)
def test_announced_encodings(spark, encoding, raw, text):
    lines = spark.createDataFrame([("f", 1, bytearray(raw + b"\r\n"))], "source_file string, line_no int, raw binary")
    manifest = spark.createDataFrame([("f", encoding)], "source_file string, encoding string")
    assert decoded_lines(lines, manifest).first().text == text


def test_scores_are_plain_decimal_numbers(spark):
    texts = ["512.5", "512,5", "1.5d", "nan", "Infinity", "1e3", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(parse_value(rows.text, "double")).collect()] == [512.5, 512.5] + [None] * 5


def test_quotes_protect_only_where_they_open_a_field(spark):
    # Made-up lines.
    lines = {
        'a;Sta "Barbara;b': ["a", 'Sta "Barbara', "b"],
        '"x;y";"say ""hi"";";z': ["x;y", 'say "hi";', "z"],
        ';"";': ["", "", ""],
        '"open;b': ['"open', "b"],
        "": [""],
    }
    rows = spark.createDataFrame([(line,) for line in lines], "text string")
    got = {r.text: r.fields for r in rows.select("text", landing.split_fields(rows.text).alias("fields")).collect()}
    assert got == lines
