"""Three-parameter item response model: item calibration and candidate abilities.

The chance that a candidate of ability ``theta`` answers item ``j`` right is

    P = c_j + (1 - c_j) / (1 + exp(-a_j (theta - b_j)))

with discrimination ``a``, difficulty ``b`` and guessing ``c``. Items are fitted
by marginal estimation: abilities are never fixed, but summed over a grid under
a standard normal prior. Each round has two steps:

* one pass over the answer sheets weighs every sheet over the grid and sums,
  per booklet, how many candidates are expected at each ability and how many
  of them answer each item right. The sums leave each task as one row per
  booklet, so sheets are neither expanded to items nor shuffled;
* the driver fits each item's three parameters to its sums. The booklets of one
  exam print the same items in different orders, and share one fit per item.

Rounds go on until no parameter moves. The tables of booklets and items are
bounded by the answer keys, and are all that reaches the driver.

Abilities are relative to the candidates of the same year and area, whose mean
is 0 and deviation 1: exams of different years share no items to link them by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.items import ITEMS, scored_sheets

ID = "NU_INSCRICAO"

# Abilities at which the standard normal prior is evaluated.
GRID = np.linspace(-5.0, 5.0, 41)
PRIOR = np.exp(-(GRID**2) / 2) / np.exp(-(GRID**2) / 2).sum()

# Priors keep items with few takers in bounds: log discrimination and
# difficulty are normal around 0 with these deviations, guessing is Beta(5, 17),
# mean about 0.23 for five options.
LOG_A_SD = 0.5
B_SD = 2.0
GUESS_PRIOR = (5.0, 17.0)


def response_sheets(current: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """Answer sheets of booklets with a key; ``marks`` holds ``1`` per right item and ``0`` otherwise.

    Sheets of one booklet lie together, so that each round weighs them in large blocks.
    """
    marks = F.array_join(F.transform("flags", lambda f: F.when(f, "1").otherwise("0")), "")
    sheets = scored_sheets(current, answer_keys).select(ID, "area", "NU_ANO", "CO_PROVA", marks.alias("marks"))
    return sheets.sortWithinPartitions("CO_PROVA")


def booklet_positions(answer_keys: DataFrame, booklet_items: DataFrame) -> pd.DataFrame:
    """The item printed at each position of each booklet; an unlisted position is an item of its own."""
    positions = answer_keys.select("CO_PROVA", F.explode(F.sequence(F.lit(1), F.lit(ITEMS))).alias("item"))
    printed = booklet_items.select("CO_PROVA", F.col("CO_POSICAO").alias("item"), "CO_ITEM")
    own = F.concat_ws("-", "CO_PROVA", "item")
    return (
        positions.join(printed, ["CO_PROVA", "item"], "left")
        .select("CO_PROVA", "item", F.coalesce(F.col("CO_ITEM").cast("string"), own).alias("key"))
        .orderBy("CO_PROVA", "item")
        .toPandas()
    )


def chance_right(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Chance of a right answer, one row per item and one column per ability of the grid."""
    slope = a[:, None] * (GRID - b[:, None])
    return c[:, None] + (1.0 - c[:, None]) / (1.0 + np.exp(-slope))


def _per_booklet(items: pd.DataFrame) -> dict[int, np.ndarray]:
    return {int(k): chance_right(g.a.to_numpy(), g.b.to_numpy(), g.c.to_numpy()) for k, g in items.groupby("CO_PROVA")}


def right_answers(marks: pd.Series) -> np.ndarray:
    """Matrix of 0 and 1, one row per sheet."""
    return (np.frombuffer("".join(marks).encode(), dtype=np.uint8).reshape(len(marks), -1) == ord("1")).astype(float)


def ability_weights(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Posterior weight of each ability of the grid, one row per sheet."""
    wrong = np.log1p(-p)
    log = x @ (np.log(p) - wrong)
    log += wrong.sum(axis=0) + np.log(PRIOR)
    log -= log.max(axis=1, keepdims=True)
    weights = np.exp(log, out=log)
    weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _expected_counts(items: pd.DataFrame) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    chances = _per_booklet(items)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for booklet, marks in batch.groupby("CO_PROVA").marks:
                x = right_answers(marks)
                weights = ability_weights(x, chances[booklet])
                found = np.vstack([weights.sum(axis=0), x.T @ weights]).ravel()
                sums[booklet] = sums.get(booklet, 0.0) + found
        yield pd.DataFrame({"CO_PROVA": list(sums), "counts": [s.tolist() for s in sums.values()]})

    return count


def expected_counts(sheets: DataFrame, items: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Candidates expected at each ability, and those answering right, per row of ``items``."""
    partial = sheets.select("CO_PROVA", "marks").mapInPandas(
        _expected_counts(items), "CO_PROVA int, counts array<double>"
    )
    total = Summarizer.metrics("sum").summary(array_to_vector("counts"))["sum"]
    rows = partial.groupBy("CO_PROVA").agg(vector_to_array(total).alias("counts")).collect()
    tables = {row["CO_PROVA"]: np.reshape(row["counts"], (ITEMS + 1, len(GRID))) for row in rows}
    none = np.zeros((ITEMS + 1, len(GRID)))
    found = [tables.get(k, none) for k in items.CO_PROVA]
    return np.stack([t[0] for t in found]), np.stack([t[i] for t, i in zip(found, items.item)])


def _log_posterior(z: np.ndarray, takers: np.ndarray, right: np.ndarray) -> np.ndarray:
    a, b, c = np.exp(z[:, 0]), z[:, 1], 1.0 / (1.0 + np.exp(-z[:, 2]))
    p = np.clip(chance_right(a, b, c), 1e-12, 1.0 - 1e-12)
    fit = (right * np.log(p) + (takers - right) * np.log1p(-p)).sum(axis=1)
    alpha, beta = GUESS_PRIOR
    return fit - z[:, 0] ** 2 / (2 * LOG_A_SD**2) - b**2 / (2 * B_SD**2) + alpha * np.log(c) + beta * np.log1p(-c)


def fit_items(z: np.ndarray, takers: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Parameters (log a, b, logit c) of highest posterior for each item's expected counts.

    Fisher scoring from ``z``. A step that does not raise an item's posterior
    is halved, and an item is done when its step has become tiny.
    """
    alpha, beta = GUESS_PRIOR
    scale = np.ones(len(z))
    height = _log_posterior(z, takers, right)
    while True:
        a, b, c = np.exp(z[:, :1]), z[:, 1:2], 1.0 / (1.0 + np.exp(-z[:, 2:]))
        s = 1.0 / (1.0 + np.exp(-a * (GRID - b)))
        p = np.clip(c + (1.0 - c) * s, 1e-12, 1.0 - 1e-12)
        slope = (1.0 - c) * s * (1.0 - s)
        d = np.stack([slope * a * (GRID - b), -slope * a, (1.0 - s) * c * (1.0 - c)], axis=1)
        gradient = (d * ((right - takers * p) / (p * (1.0 - p)))[:, None, :]).sum(axis=2)
        gradient -= np.stack([z[:, 0] / LOG_A_SD**2, z[:, 1] / B_SD**2, (alpha + beta) * c[:, 0] - alpha], axis=1)
        information = np.einsum("nik,njk,nk->nij", d, d, takers / (p * (1.0 - p)))
        guess = (alpha + beta) * c[:, 0] * (1.0 - c[:, 0])
        information += np.eye(3) * np.stack([np.full(len(z), LOG_A_SD**-2), np.full(len(z), B_SD**-2), guess], axis=1)[:, None]
        step = scale[:, None] * np.linalg.solve(information, gradient[:, :, None])[:, :, 0]
        if np.abs(step).max(initial=0.0) < 1e-7:
            return z
        reached = _log_posterior(z + step, takers, right)
        better = reached > height
        z = np.where(better[:, None], z + step, z)
        height = np.where(better, reached, height)
        scale = np.where(better, np.minimum(1.0, 2.0 * scale), scale / 2.0)


def calibrate(sheets: DataFrame, positions: pd.DataFrame, tol: float = 1e-3, max_rounds: int = 1000) -> pd.DataFrame:
    """``positions`` with the parameters ``a``, ``b`` and ``c`` of each item, from stored answer sheets.

    Ends when a round moves no parameter (log a, b, logit c) by ``tol`` or more.
    Raises ``RuntimeError`` if ``max_rounds`` do not suffice.
    """
    keys, item = np.unique(positions.key, return_inverse=True)

    def pooled(counts: np.ndarray) -> np.ndarray:
        total = np.zeros((len(keys), len(GRID)))
        np.add.at(total, item, counts)
        return total

    alpha, beta = GUESS_PRIOR
    z = np.tile([0.0, 0.0, np.log(alpha / beta)], (len(keys), 1))
    for _ in range(max_rounds):
        a, b, c = np.exp(z[:, 0]), z[:, 1], 1.0 / (1.0 + np.exp(-z[:, 2]))
        items = positions.assign(a=a[item], b=b[item], c=c[item])
        takers, right = expected_counts(sheets, items)
        fitted = fit_items(z, pooled(takers), pooled(right))
        moved = np.abs(fitted - z).max(initial=0.0)
        if moved < tol:
            return items
        z = fitted
    raise RuntimeError(f"item parameters still move by {moved:.2g} after {max_rounds} rounds")


def item_parameters(spark: SparkSession, sheets: DataFrame, items: pd.DataFrame, answer_keys: DataFrame) -> DataFrame:
    """The calibrated items of booklets that someone took, with year, area and taker counts."""
    params = spark.createDataFrame(items[["CO_PROVA", "item", "a", "b", "c"]]).select(
        F.col("CO_PROVA").cast("int"), F.col("item").cast("int"),
        F.col("a").alias("discrimination"), F.col("b").alias("difficulty"), F.col("c").alias("guessing"),
    )
    takers = sheets.groupBy("CO_PROVA").agg(F.count("*").alias("n_takers"))
    keys = answer_keys.select("CO_PROVA", "NU_ANO", "SG_AREA")
    return params.join(keys, "CO_PROVA").join(takers, "CO_PROVA").select(
        "CO_PROVA", "item", "NU_ANO", "SG_AREA", "n_takers", "discrimination", "difficulty", "guessing"
    )


def abilities(sheets: DataFrame, items: pd.DataFrame, mean: float = 500.0, sd: float = 100.0) -> DataFrame:
    """Each sheet's expected ability, its standard error, and the ability on a ``mean``/``sd`` reporting scale."""
    chances = _per_booklet(items)

    @F.pandas_udf("theta double, se double")
    def ability(booklet: pd.Series, marks: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame(index=marks.index, columns=["theta", "se"], dtype=float)
        for code, group in marks.groupby(booklet):
            weights = ability_weights(right_answers(group), chances[code])
            theta = weights @ GRID
            found.loc[group.index, "theta"] = theta
            found.loc[group.index, "se"] = np.sqrt(np.maximum(weights @ GRID**2 - theta**2, 0.0))
        return found

    scored = sheets.withColumn("ability", ability("CO_PROVA", "marks"))
    return scored.select(
        ID, "area", "NU_ANO", "CO_PROVA", "ability.theta", "ability.se",
        (F.lit(mean) + F.lit(sd) * F.col("ability.theta")).alias("ability_score"),
    )
