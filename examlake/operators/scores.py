"""Score analytics over current records: distributions, ranks, gaps, roll-ups.

Scores are first unpivoted to one row per candidate and area, keeping only
areas the candidate sat (presence code 1) with a score. Per-group statistics
are computed as aggregates (partial per task), never as window functions
over whole year-and-area groups, which would put a fifth of all rows in one
task. Where a per-candidate value needs its group's statistic, the small
aggregate is joined back, broadcast when its counted size allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.stats import pearson
from examlake.operators.joins import small_side
from examlake.schema import AREAS, presence, score

ID = "NU_INSCRICAO"

# Quantiles reported by the percentile jobs.
QUANTILES = ("0.1", "0.25", "0.5", "0.75", "0.9")


def clean_code(col: str) -> Column:
    """A code column trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def area_scores(current: DataFrame, keep: Sequence[str] = (ID, "NU_ANO")) -> DataFrame:
    """One row per candidate and sat area: ``keep`` columns, ``area``, ``score``.

    An area counts when its presence code is 1 and its score is not NULL.
    """
    per_area = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("area"),
                    F.col(presence(a)).alias("present"),
                    F.col(score(a)).alias("score"),
                )
                for a in AREAS
            ]
        )
    ).alias("s")
    return (
        current.select(*keep, per_area)
        .where((F.col("s.present") == 1) & F.col("s.score").isNotNull())
        .select(*keep, "s.area", "s.score")
    )


def score_histogram(current: DataFrame, width: float = 50.0) -> DataFrame:
    """Counts of scores per area, year and ``width``-point bin (bin start = score floored)."""
    bin_start = (F.floor(F.col("score") / width) * width).cast("double")
    return (
        area_scores(current)
        .groupBy("area", "NU_ANO", bin_start.alias("bin_start"))
        .agg(F.count("*").alias("n"))
    )


def distinct_score_counts(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group and distinct score: ``k`` scores equal, ``below`` scores lower, ``n`` in the group.

    The cumulative counts run over distinct score values only (scores carry
    one decimal, so a group has at most a few thousand), not over candidates.
    """
    counts = scores.groupBy(*groups, "score").agg(F.count("*").alias("k"))
    ordered = Window.partitionBy(*groups).orderBy("score")
    whole = Window.partitionBy(*groups)
    return counts.select(
        *groups,
        "score",
        "k",
        F.coalesce(F.sum("k").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("below"),
        F.sum("k").over(whole).alias("n"),
    )


def percentile_ranks(current: DataFrame) -> DataFrame:
    """Each sat score's percent rank within year and area: lower scores over (n - 1), 0 when n = 1."""
    scores = area_scores(current)
    groups = ["area", "NU_ANO"]
    ranks = distinct_score_counts(scores, groups).select(
        *groups,
        "score",
        F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("below") / (F.col("n") - 1)).alias("pct_rank"),
    )
    return scores.join(small_side(ranks), [*groups, "score"]).select(ID, "area", "NU_ANO", "score", "pct_rank")


def zscores(current: DataFrame) -> DataFrame:
    """Each sat score standardised by its year-and-area mean and sample deviation."""
    scores = area_scores(current)
    stats = scores.groupBy("area", "NU_ANO").agg(
        F.count("*").alias("_n"), F.avg("score").alias("_mean"), F.stddev_samp("score").alias("_sd")
    )
    z = F.when((F.col("_n") >= 2) & (F.col("_sd") > 0), (F.col("score") - F.col("_mean")) / F.col("_sd"))
    return scores.join(small_side(stats), ["area", "NU_ANO"]).select(
        ID, "area", "NU_ANO", "score", z.alias("zscore")
    )


def score_correlations(current: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of sat area scores per exam year, in one aggregate."""
    sat = {a: F.when(F.col(presence(a)) == 1, F.col(score(a))) for a in AREAS}
    pairs = [(a, b) for i, a in enumerate(AREAS) for b in AREAS[i + 1:]]
    aggs = []
    for a, b in pairs:
        n, corr = pearson(sat[a], sat[b])
        aggs += [n.alias(f"n_{a}_{b}"), corr.alias(f"r_{a}_{b}")]
    wide = current.groupBy("NU_ANO").agg(*aggs)
    return wide.select(
        "NU_ANO",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("area_a"),
                        F.lit(b).alias("area_b"),
                        F.col(f"n_{a}_{b}").alias("n_pairs"),
                        F.col(f"r_{a}_{b}").alias("corr"),
                    )
                    for a, b in pairs
                ]
            )
        ).alias("p"),
    ).select("NU_ANO", "p.area_a", "p.area_b", "p.n_pairs", "p.corr")


def sex_gaps(current: DataFrame) -> DataFrame:
    """Mean sat score of ``M`` minus ``F`` per cleaned state, year and area, where both have scores."""
    scores = area_scores(
        current.where(F.col("SG_UF_PROVA").isNotNull()).select(
            "*", clean_code("SG_UF_PROVA").alias("state"), clean_code("TP_SEXO").alias("sex")
        ),
        keep=("state", "sex", "NU_ANO"),
    )
    means = scores.groupBy("state", "NU_ANO", "area").agg(
        F.avg(F.when(F.col("sex") == "M", F.col("score"))).alias("mean_m"),
        F.avg(F.when(F.col("sex") == "F", F.col("score"))).alias("mean_f"),
    )
    return means.where(F.col("mean_m").isNotNull() & F.col("mean_f").isNotNull()).select(
        "state", "NU_ANO", "area", "mean_m", "mean_f", (F.col("mean_m") - F.col("mean_f")).alias("gap")
    )


def _sat_math() -> Column:
    return F.when(F.col("TP_PRESENCA_MT") == 1, F.col("NU_NOTA_MT"))


def income_band_rollup(current: DataFrame) -> DataFrame:
    """Counts and mean sat mathematics score by year and income band, with year and grand totals.

    ``level`` 0 is (year, band), 1 is year only, 2 is the grand total.
    """
    rolled = (
        current.where(F.col("Q006").isNotNull())
        .rollup("NU_ANO", "Q006")
        .agg(F.count("*").alias("n_candidates"), F.avg(_sat_math()).alias("mean_mt"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return rolled.select("NU_ANO", "Q006", level.alias("level"), "n_candidates", "mean_mt")


def profile_cube(current: DataFrame) -> DataFrame:
    """Counts and mean sat mathematics score over every subset of state, sex and age band.

    ``grouping`` is a bitmask of omitted dimensions: 4 state, 2 sex, 1 age band.
    """
    return (
        current.select(
            clean_code("SG_UF_PROVA").alias("state"),
            clean_code("TP_SEXO").alias("sex"),
            "TP_FAIXA_ETARIA",
            "TP_PRESENCA_MT",
            "NU_NOTA_MT",
        )
        .cube("state", "sex", "TP_FAIXA_ETARIA")
        .agg(F.grouping_id().cast("int").alias("grouping"), F.count("*").alias("n"), F.avg(_sat_math()).alias("mean_mt"))
        .select("state", "sex", "TP_FAIXA_ETARIA", "grouping", "n", "mean_mt")
    )


def _with_state(current: DataFrame) -> DataFrame:
    return current.where(F.col("SG_UF_PROVA").isNotNull()).withColumn("state", clean_code("SG_UF_PROVA"))


def presence_rates(current: DataFrame) -> DataFrame:
    """Registered, absent, present and eliminated counts per state, year and exam day.

    Day 1 is read from the human-sciences presence code, day 2 from mathematics.
    """
    days = F.explode(
        F.array(
            F.struct(F.lit(1).alias("day"), F.col("TP_PRESENCA_CH").alias("p")),
            F.struct(F.lit(2).alias("day"), F.col("TP_PRESENCA_MT").alias("p")),
        )
    ).alias("d")
    counts = (
        _with_state(current)
        .select("state", "NU_ANO", days)
        .groupBy("state", "NU_ANO", F.col("d.day").alias("day"))
        .agg(
            F.count("*").alias("n_registered"),
            F.count_if(F.col("d.p") == 0).alias("n_absent"),
            F.count_if(F.col("d.p") == 1).alias("n_present"),
            F.count_if(F.col("d.p") == 2).alias("n_eliminated"),
        )
    )
    return counts.withColumn("absent_rate", F.col("n_absent") / F.col("n_registered"))


def essay_status_summary(current: DataFrame) -> DataFrame:
    """Per state, year and essay status: count, mean total and count of zero totals."""
    return (
        _with_state(current)
        .where(F.col("TP_STATUS_REDACAO").isNotNull())
        .groupBy("state", "NU_ANO", "TP_STATUS_REDACAO")
        .agg(
            F.count("*").alias("n"),
            F.avg("NU_NOTA_REDACAO").alias("mean_total"),
            F.count_if(F.col("NU_NOTA_REDACAO") == 0).alias("n_zero"),
        )
    )


def essay_component_means(current: DataFrame) -> DataFrame:
    """Mean of each of the five competence marks per state and year, normal essays only."""
    return (
        _with_state(current)
        .where(F.col("TP_STATUS_REDACAO") == 1)
        .groupBy("state", "NU_ANO")
        .agg(F.count("*").alias("n"), *[F.avg(f"NU_NOTA_COMP{i}").alias(f"mean_comp{i}") for i in range(1, 6)])
    )


def year_over_year(current: DataFrame) -> DataFrame:
    """Mean sat mathematics score per state and year, with the change from the state's previous year."""
    means = (
        _with_state(current)
        .where((F.col("TP_PRESENCA_MT") == 1) & F.col("NU_NOTA_MT").isNotNull())
        .groupBy("state", "NU_ANO")
        .agg(F.avg("NU_NOTA_MT").alias("mean_mt"))
    )
    prev = F.lag("mean_mt").over(Window.partitionBy("state").orderBy("NU_ANO"))
    return means.select("state", "NU_ANO", "mean_mt", prev.alias("prev_mean_mt")).withColumn(
        "change", F.col("mean_mt") - F.col("prev_mean_mt")
    )


def _quantile_literals() -> Column:
    return F.array(*[F.lit(Decimal(q)).cast("decimal(3,2)") for q in QUANTILES])


def exact_quantiles(current: DataFrame) -> DataFrame:
    """Nearest-rank quantiles per year and area: the least score with at least ceil(q * n) scores at or below.

    Computed over distinct score counts, with ``q * n`` in exact decimal arithmetic.
    """
    groups = ["NU_ANO", "area"]
    counts = distinct_score_counts(area_scores(current), groups).withColumn("at_or_below", F.col("below") + F.col("k"))
    need = F.ceil(F.col("q") * F.col("n"))
    return (
        counts.select(*groups, "score", "n", "at_or_below", F.explode(_quantile_literals()).alias("q"))
        .where(F.col("at_or_below") >= need)
        .groupBy(*groups, "q")
        .agg(F.min("score").alias("value"), F.first("n").alias("n"))
        .select(*groups, F.col("q").cast("double").alias("quantile"), "value", "n")
    )


def approximate_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles per year and area from a mergeable sketch; rank error at most n / ``accuracy``."""
    qs = [float(q) for q in QUANTILES]
    sketched = (
        area_scores(current)
        .groupBy("NU_ANO", "area")
        .agg(F.percentile_approx("score", qs, accuracy).alias("values"), F.count("*").alias("n"))
    )
    return sketched.select(
        "NU_ANO",
        "area",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("values").alias("value"))).alias("z"),
        "n",
    ).select("NU_ANO", "area", F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"), "n")
