"""A plain-Python reading of stored landing lines, used as the expected result."""

from __future__ import annotations

import csv
import io

import duckdb

from examlake.schema import LANDING_COLUMNS

CODECS = {"UTF-8": "utf-8", "ISO-8859-1": "latin-1"}


def _decode(raw: bytes, encoding: str | None) -> str:
    if raw.startswith(b"\xef\xbb\xbf"):
        raw = raw[3:]
    text = raw.decode(CODECS.get(encoding or "UTF-8", "utf-8"), errors="replace")
    text = text.lstrip("﻿") if text.startswith("﻿") else text
    for end in ("\r\n", "\n", "\r"):
        if text.endswith(end):
            return text[: -len(end)]
    return text


def _fields(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text), delimiter=";", quotechar='"')) if text else [""]


def _parse(value: str | None, kind: str):
    if value is None:
        return None
    try:
        if kind == "double":
            return float(value.replace(",", "."))
        if kind in ("int", "bigint"):
            v = int(value)
            limit = 2**31 if kind == "int" else 2**63
            return v if -limit <= v < limit else None
    except ValueError:
        return None
    return value


def read_lines(data_dir: str):
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT source_file, line_no, raw FROM '{data_dir}/landing_lines.parquet' ORDER BY 1, 2"
    ).fetchall()
    enc = dict(con.execute(f"SELECT source_file, encoding FROM '{data_dir}/landing_manifest.parquet'").fetchall())
    files: dict[str, list[tuple[int, str]]] = {}
    for source_file, line_no, raw in lines:
        files.setdefault(source_file, []).append((line_no, _decode(bytes(raw), enc.get(source_file))))
    return files


def scanned_rows(data_dir: str, typed: bool = False):
    """Rows of every data line: the 17 columns (text or typed), source_file, line_no, and the reason."""
    out = []
    for source_file, lines in read_lines(data_dir).items():
        header_text = lines[0][1] if lines and lines[0][0] == 1 else None
        header = _fields(header_text) if header_text is not None else []
        for line_no, text in lines:
            if line_no == 1 or not text.strip() or text == header_text:
                continue
            fields = _fields(text)
            row = []
            bad = []
            for name, kind in LANDING_COLUMNS:
                value = None
                if name in header:
                    i = header.index(name)
                    value = fields[i] if i < len(fields) else None
                value = value if value != "" else None
                parsed = _parse(value, kind)
                if value is not None and parsed is None:
                    bad.append((header.index(name), name))
                row.append(parsed if typed else value)
            reason = None
            if len(fields) != len(header):
                reason = "field_count"
            elif bad:
                reason = "bad_value:" + min(bad)[1]
            out.append((tuple(row) + (source_file, line_no), reason))
    return out
