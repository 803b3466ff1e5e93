"""Delivered landing files, read from their stored lines.

Landing files arrive as raw lines: one row per physical line with the file
path, the 1-based line number and the line's bytes. The delivery manifest
announces each file's encoding. Reading them takes these steps, all as
column expressions in one map-side pass:

1. decode each line with its file's announced encoding (UTF-8 when the file is
   unannounced; undecodable bytes become U+FFFD), dropping a byte-order mark
   and the line end;
2. split on ``;`` outside quoted fields, then strip the quotes around a field
   (a doubled quote inside stands for one quote; a quote in the middle of an
   unquoted field is a plain character);
3. take line 1 of each file as its header and map fields to columns by header
   name, so files with swapped columns still land right; short rows give NULL
   for missing fields, extra fields are dropped and empty fields are NULL;
4. skip blank lines and copies of the header line.

The manifest and the per-file headers are the only inputs joined to the
lines. Both hold one row per file and are broadcast when their counted size
allows it, so the lines themselves are never shuffled. The headers are stored
once before they are counted, so checking their size costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.operators.joins import dimension, small_side
from examlake.schema import LANDING_COLUMNS, LANDING_NAMES
from examlake.sources.files import as_glob
from examlake.sources.lake import shared_dir

# A field with the semicolon before it: quoted whole, or all up to the next
# semicolon. A quote protects semicolons only where it opens the field.
FIELD = r';("[^"]*+(?:""[^"]*+)*+"(?=;|\z)|[^;]*)'

# Letters that windows-1252 has where ISO-8859-1 has control characters.
_CONTROLS = bytes(range(0x80, 0xA0)).decode("iso-8859-1")
_WINDOWS_LETTERS = bytes(range(0x80, 0xA0)).decode("windows-1252", errors="replace")

TEXT_TYPES = {"string"}
TYPED_COLUMNS = tuple((name, kind) for name, kind in LANDING_COLUMNS if kind not in TEXT_TYPES)


# Encodings of two or four bytes a character, by the order of the bytes. Files announced
# without an order begin with a mark that tells it; without the mark it is the second one.
BYTE_ORDERS = {"UTF-16": ("UTF-16LE", "UTF-16BE"), "UTF-32": ("UTF-32LE", "UTF-32BE")}
_LITTLE_MARKS = {"UTF-16": "FFFE", "UTF-32": "FFFE0000"}


def delivered_files(spark: SparkSession, uri: str | list[str], root: str | None = None) -> DataFrame:
    """Files below ``uri`` without their content: ``source_file, path, length, modified``."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(uri)
    return listed.select(
        _relative(F.col("path"), root or uri), "path", "length", F.col("modificationTime").alias("modified")
    )


def _relative(path: Column, root: str) -> Column:
    anchor = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.substring(path, F.locate(anchor, path) + len(anchor) + 1, F.lit(1 << 30)).alias("source_file")


def _byte_order(raw: Column, charset: Column) -> Column:
    """``charset`` with its byte order, taken from the first line of a file where the name leaves it open."""
    found = charset
    for name, (little, big) in BYTE_ORDERS.items():
        marked = F.hex(raw).startswith(_LITTLE_MARKS[name])
        found = F.when(charset == name, F.when(marked, little).otherwise(big)).otherwise(found)
    return found


def lines_from_files(
    spark: SparkSession, uri: str | list[str], manifest: DataFrame, root: str | None = None
) -> DataFrame:
    """Delivered files under ``uri`` as stored lines: ``source_file, line_no, raw, charset``.

    ``source_file`` is the path relative to ``root`` (default: ``uri``). Spark reads
    files of any size in byte ranges and looks for line ends as the file's
    announced encoding writes them. Every line is stored once in the shared folder
    with its range and its place there; a line's number is that place plus the lines of all earlier ranges.
    ``raw`` comes without the line feed, and in UTF-8 without the file's byte-order mark.

    In UTF-16 a line is also cut between two characters whose neighbouring bytes
    look like a line feed. This takes a letter of the Gurmukhi or Gujarati block next to one
    whose code is a multiple of 256.
    """
    root = root or uri
    names = dimension(manifest.select("source_file", _charset(F.col("encoding")).alias("charset")))
    wide_names = [*BYTE_ORDERS, *sum(BYTE_ORDERS.values(), ())]
    announced = names.where(F.col("charset").isin(wide_names))
    wide = [] if announced.isEmpty() else delivered_files(spark, uri, root).join(announced, "source_file").collect()

    def ranges(paths: str | list[str], encoding: str) -> DataFrame:
        text = spark.read.options(recursiveFileLookup=True, lineSep="\n", encoding=encoding).text(paths)
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        return text.select(
            _relative(path, root),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").cast("binary").alias("raw"),
            F.lit(None if encoding == "UTF-8" else encoding).alias("read_as"),
        )

    found = ranges(uri, "UTF-8")
    if wide:
        found = found.where(~F.col("source_file").isin([r.source_file for r in wide]))
    for orders in BYTE_ORDERS.items():
        for encoding in orders[1]:
            if paths := [as_glob(r.path) for r in wide if r.charset in (orders[0], encoding)]:
                found = found.unionByName(ranges(paths, encoding))
    shared_dir(spark)
    found = found.checkpoint()

    before = Window.partitionBy("source_file", "read_as").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("source_file", "read_as", "block").agg(
        F.count("*").alias("n"), F.min("place").alias("first"), F.min_by("raw", "place").alias("start")
    )
    blocks = blocks.select(
        "source_file",
        F.coalesce("read_as", F.lit("")).alias("read_as"),
        "block",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"),
        F.first("start").over(before.rowsBetween(Window.unboundedPreceding, 0)).alias("start"),
    )
    blocks = blocks.join(names, "source_file", "left")
    charset = _byte_order(F.col("start"), F.coalesce("charset", F.lit("UTF-8")))
    blocks = blocks.withColumn("charset", charset).drop("start")
    if wide:  # a file read in both orders keeps the right one
        blocks = blocks.where(F.col("read_as").isin("", F.col("charset")))
    numbered = found.withColumn("read_as", F.coalesce("read_as", F.lit(""))).join(
        small_side(blocks), ["source_file", "read_as", "block"]
    )
    line_no = (F.col("place") + F.col("shift")).cast("int").alias("line_no")
    return numbered.select("source_file", line_no, "raw", "charset")


def _charset(encoding: Column) -> Column:
    """Charset name for an announced encoding; NULL stands for UTF-8, an unknown name is an error."""
    key = F.upper(F.regexp_replace(encoding, "[^A-Za-z0-9]", ""))
    return (
        F.when(key.isin("ISO88591", "LATIN1", "L1", "ISOLATIN1"), F.lit("ISO-8859-1"))
        .when(key.isin("WINDOWS1252", "CP1252"), F.lit("windows-1252"))
        .when(key.isin("USASCII", "ASCII"), F.lit("US-ASCII"))
        .when(key == "UTF16", F.lit("UTF-16"))
        .when(key == "UTF16LE", F.lit("UTF-16LE"))
        .when(key == "UTF16BE", F.lit("UTF-16BE"))
        .when(key == "UTF32", F.lit("UTF-32"))
        .when(key == "UTF32LE", F.lit("UTF-32LE"))
        .when(key == "UTF32BE", F.lit("UTF-32BE"))
        .when(key.isNull() | key.isin("", "UTF8"), F.lit("UTF-8"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown encoding in the manifest: "), encoding)))
    )


def _wide_text(raw: Column, charset: str) -> Column:
    """Text of bytes in UTF-16 or UTF-32; what is no character becomes U+FFFD.

    The bytes are written as digits, four or eight a unit, with a comma after each, so that wrong units can be replaced.
    """
    digits, size = F.hex(raw), 4 if charset.startswith("UTF-16") else 8
    if charset.endswith("LE"):
        groups = "".join(f"${i}" for i in range(size // 2, 0, -1))
        digits = F.regexp_replace(digits, "(..)" * (size // 2), groups)
    if size == 4:
        units = F.regexp_replace(digits, "(D[89AB]..D[C-F]..|....)", "$1,")
        wrong, instead = "D[89A-F]..", "FFFD"
    else:
        units = F.regexp_replace(digits, "(........)", "$1,")
        wrong, instead = "(?:0000D[89A-F]..|(?!00(?:0.|10))........)", "0000FFFD"
    units = F.regexp_replace(units, f"(^|,){wrong}(?=,)", f"$1{instead}")
    units = F.regexp_replace(units, "(^|,)[^,]+$", f"$1{instead}")
    return F.decode(F.unhex(F.replace(units, F.lit(","), F.lit(""))), "UTF-16BE" if size == 4 else "UTF-32")


def decode_line(raw: Column, charset: Column) -> Column:
    """Text of a line's bytes: BOM and line end removed, bytes outside the charset as U+FFFD."""
    bom = F.unhex(F.lit("EFBBBF"))
    body = F.when(F.substring(raw, 1, 3) == bom, F.expr("substring(raw, 4)")).otherwise(raw)
    text = F.when(charset == "UTF-8", F.make_valid_utf8(body.cast("string")))
    latin = F.decode(body, "ISO-8859-1")
    text = text.when(charset == "ISO-8859-1", latin)
    text = text.when(charset == "US-ASCII", F.regexp_replace(latin, "[^\\x00-\\x7f]", "\ufffd"))
    text = text.when(charset == "windows-1252", F.translate(latin, _CONTROLS, _WINDOWS_LETTERS))
    for wide in sum(BYTE_ORDERS.values(), ()):
        text = text.when(charset == wide, _wide_text(raw, wide))
    text = F.regexp_replace(text, "^\ufeff", "")
    return F.regexp_replace(text, "(\r\n|\n|\r)$", "")


def _with_charset(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines with the charset of their file, as read from it or else as announced."""
    if "charset" in lines.columns:
        return lines
    names = dimension(manifest.select("source_file", _charset(F.col("encoding")).alias("charset")))
    if not names.where(F.col("charset").isin(list(BYTE_ORDERS))).isEmpty():
        starts = lines.where(F.col("line_no") == 1).select("source_file", "raw")
        order = _byte_order(F.col("raw"), F.col("charset")).alias("charset")
        names = small_side(names.join(starts, "source_file", "left").select("source_file", order))
    return lines.join(names, "source_file", "left")


def decoded_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``source_file, line_no, text``: every landed line decoded with its file's encoding."""
    text = decode_line(F.col("raw"), F.coalesce(F.col("charset"), F.lit("UTF-8")))
    return _with_charset(lines, manifest).select("source_file", "line_no", text.alias("text"))


def split_fields(text: Column) -> Column:
    """Fields of a ``;``-delimited line; quotes around a field are removed."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(FIELD), F.lit(1)),
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def file_headers(decoded: DataFrame) -> DataFrame:
    """``source_file, header_text, header``: line 1 of each file, as text and as fields."""
    return decoded.where(F.col("line_no") == 1).select(
        "source_file",
        F.col("text").alias("header_text"),
        split_fields(F.col("text")).alias("header"),
    )


def classified_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every line after line 1 with its file header, fields and kind.

    Columns: ``source_file, line_no, text, header_text, header, fields,
    is_data``. ``is_data`` is false for blank lines and header copies.
    """
    decoded = decoded_lines(lines, manifest)
    headers = small_side(file_headers(decoded))
    body = decoded.where(F.col("line_no") > 1)
    is_blank = F.col("text").rlike(r"^\s*$")
    is_header_copy = F.col("text") == F.col("header_text")
    return body.join(headers, "source_file", "left").select(
        "source_file",
        "line_no",
        "text",
        "header_text",
        "header",
        split_fields(F.col("text")).alias("fields"),
        (~is_blank & ~F.coalesce(is_header_copy, F.lit(False))).alias("is_data"),
    )


def field(name: str) -> Column:
    """Text of column ``name`` on a classified line: mapped by header name, empty as NULL."""
    pos = F.array_position(F.col("header"), F.lit(name))
    value = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
    return F.nullif(value, F.lit(""))


def parse_value(text: Column, kind: str) -> Column:
    """Typed value of a field's text; NULL when it does not parse.

    Scores are plain decimal numbers, with a point or a comma.
    """
    if kind in TEXT_TYPES:
        return text
    if kind == "double":
        plain = F.regexp_extract(text, r"^\s*([+-]?[0-9]+(?:[.,][0-9]+)?)\s*$", 1)
        return F.regexp_replace(plain, ",", ".").try_cast("double")
    return text.try_cast(kind)


def data_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classified lines that carry data: not blank, not a header copy."""
    return classified_lines(lines, manifest).where("is_data")


def csv_scan(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """All data lines as text fields: the 17 standard columns, then ``source_file, line_no``."""
    return data_lines(lines, manifest).select(
        *[field(name).alias(name) for name in LANDING_NAMES], "source_file", "line_no"
    )


def typed_columns() -> list[Column]:
    """The 17 typed columns of a classified line, then ``source_file, line_no``."""
    return [
        *[parse_value(field(name), kind).alias(name) for name, kind in LANDING_COLUMNS],
        F.col("source_file"),
        F.col("line_no"),
    ]


def typed_candidates(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """All data lines typed: ids bigint, scores double, codes int, text kept exactly."""
    return data_lines(lines, manifest).select(*typed_columns())


def _fails(name: Column, text: Column) -> Column:
    """True when a non-empty field does not parse as the type of the column its header names."""
    by_kind: dict[str, list[str]] = {}
    for col, kind in TYPED_COLUMNS:
        by_kind.setdefault(kind, []).append(col)
    bad = F.lit(False)
    for kind, cols in by_kind.items():
        bad = bad | (name.isin(*cols) & parse_value(text, kind).isNull())
    return text.isNotNull() & (text != "") & bad


def quarantine_reason() -> Column:
    """Why a classified line cannot be read cleanly; NULL for a good line.

    ``field_count`` when the line's field count differs from its header's;
    otherwise ``bad_value:<column>`` naming the first column, in header order,
    whose non-empty text does not parse as its type. The header and the
    fields are walked once, side by side.
    """
    bad_names = F.filter(
        F.zip_with(F.col("header"), F.col("fields"), lambda h, f: F.when(_fails(h, f), h)),
        lambda n: n.isNotNull(),
    )
    return F.when(F.size("fields") != F.size("header"), F.lit("field_count")).otherwise(
        F.concat(F.lit("bad_value:"), F.get(bad_names, 0))
    )


def quarantined_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Data lines that cannot be read cleanly: ``source_file, line_no, text, reason``."""
    return (
        data_lines(lines, manifest)
        .select("source_file", "line_no", "text", quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def parsed_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Data lines with their typed columns, raw text and quarantine reason, from one parse."""
    return data_lines(lines, manifest).select(*typed_columns(), "text", quarantine_reason().alias("reason"))


def _type_rule(values: DataFrame) -> DataFrame:
    v = F.col("value")
    integral = v.rlike(r"^-?[0-9]+$")
    return values.groupBy("name").agg(
        F.count(v).alias("n"),
        F.bool_and(integral & v.try_cast("int").isNotNull()).alias("all_int"),
        F.bool_and(integral & v.try_cast("bigint").isNotNull()).alias("all_bigint"),
        F.bool_and(v.rlike(r"^-?[0-9]+(\.[0-9]+)?$")).alias("all_double"),
    )


def infer_schema(spark: SparkSession, scanned: DataFrame, names=LANDING_NAMES) -> DataFrame:
    """Type of each text column from all its non-NULL values: ``ordinal, name, type``.

    ``int`` when every value is an optional minus and digits fitting 32 bits,
    else ``bigint`` when they fit 64 bits, else ``double`` when every value is
    a decimal number with an optional point, else ``string``; a column without
    values is ``string``. One aggregate over all values, partial per task.
    """
    stacked = scanned.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in names])).alias("c")
    ).select("c.name", "c.value").where(F.col("value").isNotNull())
    stats = _type_rule(stacked)
    ordinals = spark.createDataFrame(list(enumerate(names, start=1)), "ordinal int, name string")
    kind = (
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, "string")
        .when(F.col("all_int"), "int")
        .when(F.col("all_bigint"), "bigint")
        .when(F.col("all_double"), "double")
        .otherwise("string")
    )
    return ordinals.join(F.broadcast(stats), "name", "left").select("ordinal", "name", kind.alias("type"))


def manifest_reconciliation(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Announced against landed files: ``source_file, declared_rows, parsed_rows, status``.

    ``parsed_rows`` counts the data lines read from a landed file (bad lines
    included); status is ``missing``, ``unannounced``, ``count_mismatch`` or ``ok``.
    """
    landed = lines.select("source_file").distinct()
    parsed = classified_lines(lines, manifest).groupBy("source_file").agg(F.count_if("is_data").alias("n_data"))
    per_file = landed.join(parsed, "source_file", "left").select(
        "source_file", F.coalesce("n_data", F.lit(0)).cast("bigint").alias("parsed_rows")
    )
    declared = manifest.select("source_file", F.col("declared_rows").cast("bigint"))
    status = (
        F.when(F.col("parsed_rows").isNull(), "missing")
        .when(F.col("declared_rows").isNull(), "unannounced")
        .when(F.col("declared_rows") != F.col("parsed_rows"), "count_mismatch")
        .otherwise("ok")
    )
    return declared.join(per_file, "source_file", "full_outer").select(
        "source_file", "declared_rows", "parsed_rows", status.alias("status")
    )


def schema_drift(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each landed file's header against the most common one.

    The common header is the one most files share, ties to the text that
    sorts first. ``matches`` means equal field by field; ``reordered`` means
    the same names, each once, in another order.
    """
    headers = file_headers(decoded_lines(lines, manifest))
    most_common = (
        headers.groupBy("header_text", "header")
        .agg(F.count("*").alias("n"))
        .select(F.min_by("header", F.struct((-F.col("n")).alias("rank"), F.col("header_text"))).alias("ref"))
    )
    common = most_common.select("ref").scalar()
    common_sorted = most_common.select(F.array_sort("ref")).scalar()
    h = F.col("header")
    matches = h == common
    same_names = (
        (F.size(h) == F.size(common))
        & (F.size(F.array_distinct(h)) == F.size(h))
        & (F.array_sort(h) == common_sorted)
    )
    return headers.select(
        "source_file",
        F.size(h).alias("n_columns"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
        F.coalesce(same_names & ~matches, F.lit(False)).alias("reordered"),
    )


def delivered_at(manifest: DataFrame) -> DataFrame:
    """``source_file, delivered_at`` of announced files."""
    return manifest.select("source_file", "delivered_at")

