"""Remove lines that repeat an earlier line exactly or but for one word.

Two lines are near duplicates if one word changed, inserted or left out turns
one into the other. Every line emits a key for each way to leave out a word and
for each gap where a word could stand; near duplicates share a key. Keys hold
the position and position-bound hashes of the words before and after it, so
equal keys prove a distance of one word and no pair of lines is ever formed:
the earliest line of each key decides for all its lines.

Only lines that may have a near duplicate emit keys: with one word changed,
either the first or the second half of the words stays as it was, so a line
whose halves nobody shares is left out beforehand.

Documents are ordered by id, their lines by position, and every line is judged
on the input as given. Lines with fewer than ``min_words`` words have no near
duplicates, as one word is too much of them; their exact repeats go like all
others. Lines without words always stay, as does a NULL text. Rows repeated
whole count as one document: each keeps the lines that one would keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.llm.storage import stored_table

MIN_WORDS = 5
#: White space within a line, besides the blank.
_WHITE = "\t\x0b\x0c\r"
#: All joins shuffle: lines grow with the corpus on both sides, so none is broadcast because it happens to be small.
_SHUFFLED = "merge"


def _words(line: Column) -> Column:
    for white in _WHITE:
        line = F.replace(line, F.lit(white), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def document_key(id_col: Column, text: Column) -> Column:
    """Tells documents apart, also different texts under one id; ordered by id."""
    return F.struct(id_col.alias("id"), F.hash(text).alias("twin"))


def _half_keys() -> Column:
    """Hashes of the first and last halves of a line, for lines one word longer too."""
    keys = []
    for n in (F.floor(F.size("words") / 2).cast("int"), F.floor((F.size("words") - 1) / 2).cast("int")):
        keys.append(F.xxhash64(F.lit("first"), n, F.slice("words", F.lit(1), n)))
        keys.append(F.xxhash64(F.lit("last"), n, F.slice("words", F.size("words") - n + 1, n)))
    return F.array_distinct(F.array(*keys))


def _word_keys(lines: DataFrame) -> DataFrame:
    """(key, left_out, doc, line): a key without each word, and one for each gap.

    ``copy`` tells apart rows that repeat a document. The rows of a document are
    in one partition already, so the windows below move no data.
    """
    words = lines.select("doc", "line", "copy", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    words = words.select(
        "doc",
        "line",
        "copy",
        "at",
        F.xxhash64("at", "word").alias("ahead"),
        F.xxhash64(F.col("n") - F.col("at"), "word").alias("behind"),
    )
    own = Window.partitionBy("doc", "line", "copy")
    order = own.orderBy("at")
    before = F.coalesce(F.bit_xor("ahead").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    seen = F.bit_xor("behind").over(order.rowsBetween(Window.unboundedPreceding, 0))
    total = F.bit_xor("behind").over(own.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    hashes = words.select(
        "doc",
        "line",
        "at",
        "ahead",
        "behind",
        before.alias("before"),
        total.bitwiseXOR(seen).alias("after"),
        F.lead("at").over(order).isNull().alias("last"),
    )
    without = F.struct(F.xxhash64("at", "before", "after").alias("key"), F.lit(True).alias("left_out"))
    gap = F.struct(
        F.xxhash64("at", "before", F.col("after").bitwiseXOR(F.col("behind"))).alias("key"),
        F.lit(False).alias("left_out"),
    )
    end = F.struct(
        F.xxhash64(F.col("at") + 1, F.col("before").bitwiseXOR(F.col("ahead")), F.lit(0).cast("long")).alias("key"),
        F.lit(False).alias("left_out"),
    )
    return hashes.select(
        F.inline(F.when(F.col("last"), F.array(without, gap, end)).otherwise(F.array(without, gap))), "doc", "line"
    )


def _may_have_near(first: DataFrame) -> DataFrame:
    """(doc, wanted): the lines that share a half with another line, by document."""
    halves = first.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    lines = halves.join(shared.hint(_SHUFFLED), "half", "left_semi").select("first.*")
    return lines.groupBy("doc").agg(F.collect_set("line").alias("wanted"))


def _near_lines(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, line) of the wanted lines within one word of an earlier one."""
    lines = texts.join(wanted.hint(_SHUFFLED), "doc").withColumn("copy", F.monotonically_increasing_id())
    lines = lines.select("doc", "copy", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("line"))
    keys = _word_keys(lines.select("doc", "copy", "line", _words(F.get("lines", F.col("line"))).alias("words")))
    place = F.struct("doc", "line")
    earliest = (
        keys.groupBy("key")
        .agg(
            F.min(F.when(F.col("left_out"), place)).alias("without"),
            F.min(F.when(~F.col("left_out"), place)).alias("whole"),
            F.count("*").alias("n"),
        )
        .where("n > 1 and without is not null")
        .drop("n")
    )
    # A key without a word meets any line; a whole line meets only lines without a word.
    rival = F.when(F.col("left_out"), F.least("without", "whole")).otherwise(F.col("without"))
    return keys.join(earliest.hint(_SHUFFLED), "key").where(rival < place).select("doc", "line").distinct()


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """(doc, line) of every line with an earlier exact or near duplicate.

    ``doc`` holds the id and a hash of the text; lines count from 0.
    """
    text = F.col(f"`{text_col}`")
    texts = docs.select(document_key(F.col(f"`{id_col}`"), text).alias("doc"), text.alias("text"))
    numbered = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    numbered = numbered.select(F.struct("doc", "line").alias("place"), _words(F.col("content")).alias("words"))
    numbered = numbered.where(F.size("words") > 0)
    content = [F.xxhash64("words").alias("content"), F.xxhash64(F.lit(1), "words").alias("check")]

    first = stored_table(
        numbered.select(*content, "place", F.when(F.size("words") >= min_words, _half_keys()).alias("halves"))
        .groupBy("content", "check")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"), F.first("halves").alias("halves"))
    )
    near = stored_table(_near_lines(texts, stored_table(_may_have_near(first))))
    near = near.select(F.struct("doc", "line").alias("first"), F.lit(True).alias("near"))
    flagged = stored_table(
        first.drop("halves").join(near.hint(_SHUFFLED), "first", "left").where("copies > 1 or near").drop("copies")
    )
    return (
        numbered.select(*content, "place")
        .join(flagged.hint(_SHUFFLED), ["content", "check"])
        .where(F.col("near") | (F.col("first") < F.col("place")))
        .select("place.*")
        .distinct()
    )


def _true(times: Column) -> Column:
    return F.array_repeat(F.lit(True), times)


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Drop repeated lines: struct ``row`` as given, struct ``found`` with text, n_lines and n_removed."""
    removed = (
        repeated_lines(docs, id_col, text_col, min_words)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("line")).alias("removed"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    text = F.col(f"row.`{text_col}`")
    joined = rows.join(removed.hint(_SHUFFLED), document_key(F.col(f"row.`{id_col}`"), text) == F.col("doc"), "left")
    lines = F.split(text, "\n")
    # One flag a line, from the gaps between removed lines, so that long texts take linear time.
    gap = F.transform(
        "removed",
        lambda line, i: F.concat(
            _true(line - F.when(i > 0, F.get("removed", i - 1)).otherwise(-1) - 1), F.array(F.lit(False))
        ),
    )
    flags = F.concat(F.flatten(gap), _true(F.size(lines) - F.array_max("removed") - 1))
    kept = F.array_join(F.zip_with(lines, flags, lambda line, stays: F.when(stays, line)), "\n")
    return joined.select(
        "row",
        F.struct(
            F.when(F.col("removed").isNull(), text).otherwise(kept).alias("text"),
            F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        ).alias("found"),
    )
