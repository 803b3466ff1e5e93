"""Answer-sheet analysis: scoring against booklet keys and item statistics.

Each candidate's answer string for an area holds one mark per item in the
booklet's order: ``A``-``E``, ``.`` for blank, ``*`` for a double mark. The
booklet's key (``answer_keys.TX_GABARITO``) holds the correct option per
item. A candidate takes a booklet when the answer string is present and the
booklet code is a key of that area.

Marks are compared with array higher-order functions inside the JVM. Only where a
sheet is tried against several keys do Arrow batches of sheets meet them as arrays. Item statistics explode each
sheet to its 45 items inside the map stage and aggregate per booklet item
right away, so the shuffle carries one partial row per booklet item and task
rather than one row per answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.joins import dimension
from examlake.schema import AREAS, answers, booklet, presence, score

ID = "NU_INSCRICAO"
ITEMS = 45
NOT_ANSWERS = ("", ".", "*")
NO_MARK = 2**32 - 1  # no character has this code


def item_positions(n_items: int = ITEMS) -> Column:
    return F.sequence(F.lit(1), F.lit(n_items))


def marks(text: Column, n_items: int = ITEMS) -> Column:
    """Array of the marks at items 1..n; the empty string past the end of the text."""
    return F.transform(item_positions(n_items), lambda i: F.substring(text, i, F.lit(1)))


def sheet_marks(answer_text: Column, n_items: int = ITEMS) -> Column:
    """Array of the marks of a sheet, at most one per item."""
    return F.split(F.substring(answer_text, 1, n_items), "")


def key_marks(key_text: Column, n_items: int = ITEMS) -> Column:
    """Array of the right marks at items 1..n; NULL where no answer can be right."""
    return F.transform(
        F.split(F.rpad(key_text, n_items, "."), ""), lambda mark: F.when(~mark.isin(*NOT_ANSWERS), mark)
    )


def correct_flags(given: Column, right: Column) -> Column:
    """Array of booleans: item i's mark equals the key's and is a real answer.

    Takes ``sheet_marks`` and ``key_marks``, so that a text is cut into marks once
    however many comparisons it enters.
    """
    return F.zip_with(right, given, lambda r, g: F.coalesce(r == g, F.lit(False)))


def count_true(flags: Column) -> Column:
    return F.size(F.array_remove(flags, False))


def count_char(text: Column, ch: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))).cast("int")


def answer_sheets(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per candidate and area with an answer string.

    Columns: ``NU_INSCRICAO, NU_ANO, CO_MUNICIPIO_PROVA, area, CO_PROVA,
    TX_RESPOSTAS, present, score`` and ``keep``.
    """
    sheet = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("area"),
                    F.col(booklet(a)).alias("CO_PROVA"),
                    F.col(answers(a)).alias("TX_RESPOSTAS"),
                    F.col(presence(a)).alias("present"),
                    F.col(score(a)).alias("score"),
                )
                for a in AREAS
            ]
        )
    ).alias("s")
    return (
        current.select(ID, "NU_ANO", "CO_MUNICIPIO_PROVA", *keep, sheet)
        .where(F.col("s.TX_RESPOSTAS").isNotNull())
        .select(ID, "NU_ANO", "CO_MUNICIPIO_PROVA", *keep, "s.*")
    )


def _keys(answer_keys: DataFrame) -> DataFrame:
    return dimension(
        answer_keys.select(
            "CO_PROVA",
            F.col("SG_AREA").alias("area"),
            F.col("NU_ANO").alias("key_year"),
            "TX_COR",
            "TX_GABARITO",
            key_marks(F.col("TX_GABARITO")).alias("key_marks"),
        )
    )


def scored_sheets(
    current: DataFrame, answer_keys: DataFrame, how: str = "inner", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Answer sheets joined to their booklet key, with ``flags`` per item and ``n_correct``."""
    joined = answer_sheets(current, keep).join(_keys(answer_keys), ["CO_PROVA", "area"], how)
    flags = correct_flags(sheet_marks(F.col("TX_RESPOSTAS")), F.col("key_marks"))
    return joined.withColumn("flags", flags).withColumn(
        "n_correct", F.when(F.col("key_marks").isNotNull(), count_true(F.col("flags")))
    )


def objective_scoring(current: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """Per candidate and area with an answer string: booklet, correct, blank and double marks.

    ``n_correct`` is NULL when the booklet has no key for the area.
    """
    return scored_sheets(current, answer_keys, how="left").select(
        ID,
        "area",
        "CO_PROVA",
        F.col("n_correct").cast("int").alias("n_correct"),
        count_char(F.col("TX_RESPOSTAS"), ".").alias("n_blank"),
        count_char(F.col("TX_RESPOSTAS"), "*").alias("n_double"),
    )


def _item_rows(current: DataFrame, answer_keys: DataFrame) -> DataFrame:
    return scored_sheets(current, answer_keys).select(
        "CO_PROVA", "n_correct", F.posexplode("flags").alias("pos", "correct")
    ).withColumn("item", F.col("pos") + 1)


def item_difficulty(current: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """Per booklet item: takers, correct answers and the share correct."""
    return (
        _item_rows(current, answer_keys)
        .groupBy("CO_PROVA", "item")
        .agg(F.count("*").alias("n_takers"), F.count_if("correct").alias("n_correct"))
        .withColumn("p_correct", F.col("n_correct") / F.col("n_takers"))
    )


def item_discrimination(current: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """Per booklet item: point-biserial correlation of item correctness with the total correct.

    Both are whole numbers, so plain sums carry the correlation exactly to its last step.
    NULL when all takers agree on the item or in their totals.
    """
    total = F.col("n_correct").cast("long")
    sums = _item_rows(current, answer_keys).groupBy("CO_PROVA", "item").agg(
        F.count("*").alias("n_takers"), F.count_if("correct").alias("right"), F.sum(total).alias("total"),
        F.sum(total * total).alias("squares"), F.coalesce(F.sum(F.when(F.col("correct"), total)), F.lit(0)).alias("shared"),
    )
    n, x, t, tt, xt = (F.col(c).cast("decimal(18,0)") for c in ("n_takers", "right", "total", "squares", "shared"))
    spread_x, spread_t, both = ((a - b).cast("double") for a, b in ((n * x, x * x), (n * tt, t * t), (n * xt, x * t)))
    corr = F.when((spread_x > 0) & (spread_t > 0), both / (F.sqrt(spread_x) * F.sqrt(spread_t)))
    return sums.select("CO_PROVA", "item", "n_takers", corr.alias("discrimination"))


def booklet_item_linking(current: DataFrame, answer_keys: DataFrame, booklet_items: DataFrame) -> DataFrame:
    """Where each item stands in every booklet, with its share correct there and over all its copies.

    Booklets that nobody took are kept with zero takers and NULL shares.
    """
    stats = item_difficulty(current, answer_keys).withColumnRenamed("item", "CO_POSICAO")
    placed = (
        booklet_items.where(F.col("CO_POSICAO").between(1, ITEMS))
        .join(answer_keys.select("CO_PROVA", "NU_ANO", "SG_AREA", "TX_COR"), "CO_PROVA")
        .join(stats, ["CO_PROVA", "CO_POSICAO"], "left")
        .withColumn("n_takers", F.coalesce("n_takers", F.lit(0)))
    )
    copies = Window.partitionBy("NU_ANO", "SG_AREA", "CO_ITEM")
    n_item = F.sum("n_takers").over(copies)
    return placed.select(
        "NU_ANO", "SG_AREA", "CO_ITEM", "CO_PROVA", "TX_COR", "CO_POSICAO", "n_takers", "p_correct",
        n_item.alias("n_item"), F.try_divide(F.sum("n_correct").over(copies), n_item).alias("p_item"),
    )


def item_bias_by_sex(current: DataFrame, answer_keys: DataFrame, booklet_items: DataFrame) -> DataFrame:
    """Mantel-Haenszel odds ratio of each item: M against F among takers with equally many correct marks.

    Above 1 the item favours M. Answers are counted per booklet item, sex and
    number of correct marks before they meet the items, so only counts are joined.
    """
    takers = current.where(F.col("TP_SEXO").isin("M", "F"))
    answers = scored_sheets(takers, answer_keys, keep=("TP_SEXO",)).select(
        "CO_PROVA", F.col("key_year").alias("NU_ANO"), F.col("area").alias("SG_AREA"), "n_correct",
        (F.col("TP_SEXO") == "M").alias("m"), F.posexplode("flags").alias("pos", "right"),
    )
    m, right = F.col("m"), F.col("right")
    counts = {"mr": m & right, "mw": m & ~right, "fr": ~m & right, "fw": ~m & ~right}
    per_booklet = answers.groupBy(
        "CO_PROVA", "NU_ANO", "SG_AREA", "n_correct", (F.col("pos") + 1).alias("CO_POSICAO")
    ).agg(*[F.count_if(found).alias(name) for name, found in counts.items()])
    group = (
        per_booklet.join(booklet_items, ["CO_PROVA", "CO_POSICAO"])
        .groupBy("NU_ANO", "SG_AREA", "CO_ITEM", "n_correct")
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
    n = F.col("mr") + F.col("mw") + F.col("fr") + F.col("fw")
    return group.groupBy("NU_ANO", "SG_AREA", "CO_ITEM").agg(
        F.sum(F.col("mr") + F.col("mw")).alias("n_m"),
        F.sum(F.col("fr") + F.col("fw")).alias("n_f"),
        F.try_divide(F.sum(F.col("mr") * F.col("fw") / n), F.sum(F.col("mw") * F.col("fr") / n)).alias("odds_ratio"),
    )


def answer_option_distribution(current: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """How often each mark was given per booklet item, and whether it is the key's option."""
    sheets = answer_sheets(current).join(_keys(answer_keys), ["CO_PROVA", "area"])
    pairs = F.arrays_zip(
        marks(F.col("TX_RESPOSTAS")).alias("mark"), marks(F.col("TX_GABARITO")).alias("key")
    )
    return (
        sheets.select("CO_PROVA", F.posexplode(pairs).alias("pos", "m"))
        .where(F.col("m.mark") != "")
        .groupBy("CO_PROVA", (F.col("pos") + 1).alias("item"), F.col("m.mark").alias("mark"))
        .agg(F.count("*").alias("n"), F.first(F.col("m.mark") == F.col("m.key")).alias("is_key"))
    )


def _characters(texts: list[str]) -> np.ndarray:
    """Character codes of texts, one row per text and one column per item; 0 past the end of a text."""
    return np.array(texts, dtype=f"U{ITEMS}").view(np.uint32).reshape(len(texts), ITEMS)


def _correct_by_key(answer_text: pd.Series, key_texts: pd.Series) -> pd.Series:
    """Number of correct marks of each sheet by each of its keys; ``key_texts`` are lines of one text."""
    found = pd.Series(index=answer_text.index, dtype=object)
    for lines, sheets in answer_text.groupby(key_texts):
        keys = _characters(lines.split("\n"))
        keys[np.isin(keys, [0, *map(ord, filter(None, NOT_ANSWERS))])] = NO_MARK
        given = _characters(sheets.tolist())
        counts = np.stack([(given == key).sum(axis=1) for key in keys], axis=1)
        found[sheets.index] = pd.Series(list(counts.astype(np.int32)), index=sheets.index)
    return found


def wrong_booklets(current: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """Sheets that another booklet of the same year and area fits better than the recorded one.

    The keys of the other booklets travel with the recorded booklet's key, so
    every sheet is marked against all of them in one pass, without another
    join. The best booklet has the most correct marks; the smallest code wins ties.
    """
    keys = answer_keys.select("NU_ANO", F.col("SG_AREA").alias("area"), "CO_PROVA", "TX_GABARITO")
    listed = F.sort_array(F.collect_list(F.struct("CO_PROVA", "TX_GABARITO")))
    others = keys.groupBy("NU_ANO", "area").agg(listed.alias("keys")).select(
        "NU_ANO", "area", F.col("keys.CO_PROVA").alias("codes"), F.array_join("keys.TX_GABARITO", "\n").alias("key_texts")
    )
    sheets = answer_sheets(current).select(ID, "CO_PROVA", "area", "TX_RESPOSTAS")
    tried = dimension(keys.join(others, ["NU_ANO", "area"]).select("CO_PROVA", "area", "codes", "key_texts"))
    n_correct = F.pandas_udf(_correct_by_key, "array<int>")
    marked = sheets.join(tried, ["CO_PROVA", "area"]).withColumn("n", n_correct("TX_RESPOSTAS", "key_texts"))

    def at(values: str, place: Column) -> Column:
        return F.element_at(values, place.cast("int"))

    best = F.array_position("n", F.array_max("n"))
    found = F.struct(
        at("n", F.array_position("codes", F.col("CO_PROVA"))).alias("n_correct"),
        at("codes", best).alias("best_prova"), at("n", best).alias("n_correct_best"),
    )
    # A filter on generated columns stays behind the marking; below it, sheets would be marked twice.
    return marked.select(ID, "area", "CO_PROVA", F.inline(F.array(found))).where(F.col("n_correct_best") > F.col("n_correct"))


def booklet_equivalence(current: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """Per booklet: takers, mean correct, mean sat score and difference from its year-and-area mean."""
    per_booklet = (
        scored_sheets(current, answer_keys)
        .groupBy("CO_PROVA", F.col("key_year").alias("NU_ANO"), F.col("area").alias("SG_AREA"), "TX_COR")
        .agg(
            F.count("*").alias("n_takers"),
            F.sum("n_correct").alias("_sum_correct"),
            F.avg("n_correct").alias("mean_correct"),
            F.avg(F.when(F.col("present") == 1, F.col("score"))).alias("mean_score"),
        )
    )
    group = Window.partitionBy("NU_ANO", "SG_AREA")
    overall = F.sum("_sum_correct").over(group) / F.sum("n_takers").over(group)
    return per_booklet.select(
        "CO_PROVA", "NU_ANO", "SG_AREA", "TX_COR", "n_takers", "mean_correct", "mean_score",
        (F.col("mean_correct") - overall).alias("diff_correct"),
    )


def identical_answer_groups(current: DataFrame, max_blanks: int = 5) -> DataFrame:
    """Candidates at the same test municipality, year and area with identical answer strings.

    Sheets with more than ``max_blanks`` blanks are left out (mostly-blank
    sheets agree by chance). Groups of two or more list their ids ascending.
    """
    sheets = answer_sheets(current).where(
        F.col("CO_MUNICIPIO_PROVA").isNotNull() & (count_char(F.col("TX_RESPOSTAS"), ".") <= max_blanks)
    )
    return (
        sheets.groupBy("NU_ANO", "CO_MUNICIPIO_PROVA", "area", "TX_RESPOSTAS")
        .agg(F.count("*").alias("n_candidates"), F.sort_array(F.collect_list(ID)).alias("ids"))
        .where(F.col("n_candidates") >= 2)
    )
