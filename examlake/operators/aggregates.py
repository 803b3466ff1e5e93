"""Keyed summaries: means, counts, category counts, the state profile.

All summaries are single ``groupBy().agg()`` calls, so Spark runs a partial
aggregate before the shuffle and a final one after it: the shuffle carries one
row per key and map task, whatever the skew between keys. Several summaries
over the same rows are computed in one aggregate rather than as separate
aggregates joined afterwards, which would scan and shuffle once per summary.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.schema import PROFILE_COLUMNS


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_means(df: DataFrame, keys: str | Sequence[str], means: Mapping[str, str]) -> DataFrame:
    """Arithmetic mean per key of each column in ``means`` (alias -> column).

    Each mean skips its own NULLs and counts zeros; a group without values
    keeps its row with a NULL mean. A NULL key is a group of its own.
    """
    return df.groupBy(*_keys(keys)).agg(*[F.avg(col).alias(alias) for alias, col in means.items()])


def group_count(df: DataFrame, keys: str | Sequence[str], col: str, alias: str) -> DataFrame:
    """Number of non-NULL values of ``col`` per key; may be 0."""
    return df.groupBy(*_keys(keys)).agg(F.count(col).alias(alias))


def category_count_columns(col: str, categories: Mapping[str, str]) -> list[Column]:
    """One count per category (alias -> value): rows whose ``col`` equals the value exactly."""
    return [F.count_if(F.col(col) == F.lit(value)).alias(alias) for alias, value in categories.items()]


def all_positive(aliases: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a) > 0 for a in aliases])


def category_counts(
    df: DataFrame, keys: str | Sequence[str], col: str, categories: Mapping[str, str]
) -> DataFrame:
    """Counts of each category side by side, for non-NULL keys having every category.

    Matching is exact (case and blanks count); other values count as none of
    the categories. A key missing any category is left out, so no published
    count is 0.
    """
    ks = _keys(keys)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in ks])
    return (
        df.where(not_null)
        .groupBy(*ks)
        .agg(*category_count_columns(col, categories))
        .where(all_positive(list(categories)))
    )


def join_on_key(frames: Sequence[DataFrame], keys: str | Sequence[str]) -> DataFrame:
    """Inner-join keyed summaries; the key appears once, first, then each frame's columns."""
    ks = _keys(keys)
    return reduce(lambda left, right: left.join(right, ks, "inner"), frames)


# Mean age-band code: the band code, not years.
AGE_BAND_MEAN = {"med_nu_idade": "TP_FAIXA_ETARIA"}
# Mean score of each objective area.
SCORE_MEANS = {"med_mt": "NU_NOTA_MT", "med_cn": "NU_NOTA_CN", "med_ch": "NU_NOTA_CH", "med_lc": "NU_NOTA_LC"}
# Sex codes counted by the profile, matched exactly.
SEX_CODES = {"count_m": "M", "count_f": "F"}

STATE = "SG_UF_PROVA"


def state_age_band_mean(candidates: DataFrame) -> DataFrame:
    """Mean age-band code per state as stored; the NULL state is a group."""
    return group_means(candidates, STATE, AGE_BAND_MEAN)


def state_sex_counts(candidates: DataFrame) -> DataFrame:
    """Counts of sex codes ``M`` and ``F`` per non-NULL state having both."""
    return category_counts(candidates, STATE, "TP_SEXO", SEX_CODES)


def state_score_means(candidates: DataFrame) -> DataFrame:
    """Four mean area scores per non-NULL state."""
    return group_means(candidates.where(F.col(STATE).isNotNull()), STATE, SCORE_MEANS)


def state_profile(candidates: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL state having both sex codes: mean age band, counts, mean scores.

    Equal to inner-joining the three summaries above, computed in one scan and
    one shuffle: the NULL-state filter and the both-codes condition stand in
    for the rows the joins would drop. ``extra_keys`` splits each state
    further (by exam year, say).
    """
    return (
        candidates.where(F.col(STATE).isNotNull())
        .groupBy(STATE, *extra_keys)
        .agg(
            F.avg(AGE_BAND_MEAN["med_nu_idade"]).alias("med_nu_idade"),
            *category_count_columns("TP_SEXO", SEX_CODES),
            *[F.avg(col).alias(alias) for alias, col in SCORE_MEANS.items()],
        )
        .where(all_positive(list(SEX_CODES)))
    )


def state_year_profile(candidates: DataFrame) -> DataFrame:
    """The state profile per exam year: one row per non-NULL state and year having both sex codes."""
    return state_profile(candidates, ("NU_ANO",)).select(STATE, "NU_ANO", *[c for c in PROFILE_COLUMNS if c != STATE])


def state_profile_from_summaries(age: DataFrame, sex: DataFrame, scores: DataFrame) -> DataFrame:
    """The state profile from the three stored summaries, joined on the state."""
    return join_on_key([age, sex, scores], STATE)
