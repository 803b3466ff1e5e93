"""Profiles of municipalities, regions and schools, named from the registries.

Records are aggregated on integer codes first and names are joined to the
small aggregate afterwards; where a registry attribute is itself a grouping
key (region, school type), the registry is joined to the records with a
size-checked broadcast so the records are not shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.joins import dimension
from examlake.schema import AREAS, presence, score

ID = "NU_INSCRICAO"


def sat_mean(area: str) -> Column:
    """Mean score of an area over candidates who sat it."""
    return F.avg(F.when(F.col(presence(area)) == 1, F.col(score(area))))


def area_means(prefix: str = "mean_") -> list[Column]:
    return [sat_mean(a).alias(f"{prefix}{a.lower()}") for a in AREAS]


def municipality_profile(current: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count and mean scores per registered test municipality with records, named from the registry."""
    per_code = current.groupBy(F.col("CO_MUNICIPIO_PROVA").alias("CO_MUNICIPIO")).agg(
        F.count("*").alias("n_candidates"),
        *area_means(),
        F.avg(F.when(F.col("TP_STATUS_REDACAO") == 1, F.col("NU_NOTA_REDACAO"))).alias("mean_redacao"),
    )
    registry = dimension(municipalities.select("CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF"))
    return per_code.join(registry, "CO_MUNICIPIO").select(
        "CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF", "n_candidates", "mean_cn", "mean_ch", "mean_lc", "mean_mt", "mean_redacao"
    )


def region_profile(current: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count and mean sat scores per region (via the test municipality) and year."""
    regions = dimension(
        municipalities.select(F.col("CO_MUNICIPIO").alias("CO_MUNICIPIO_PROVA"), "NO_REGIAO")
    )
    return (
        current.join(regions, "CO_MUNICIPIO_PROVA")
        .groupBy("NO_REGIAO", "NU_ANO")
        .agg(F.count("*").alias("n"), *area_means())
    )


def top_municipalities(current: DataFrame, municipalities: DataFrame, k: int = 20) -> DataFrame:
    """Registered test municipalities with the most records, ties at rank ``k`` kept.

    The rank filter is planned with a partial top-``k`` per task, so only a
    few rows per task reach the single ordered partition.
    """
    registry = dimension(municipalities.select("CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF"))
    counts = (
        current.groupBy(F.col("CO_MUNICIPIO_PROVA").alias("CO_MUNICIPIO"))
        .agg(F.count("*").alias("n_candidates"))
        .join(registry, "CO_MUNICIPIO")
    )
    rank = F.rank().over(Window.orderBy(F.col("n_candidates").desc()))
    return (
        counts.select("CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF", "n_candidates", rank.cast("int").alias("rank"))
        .where(F.col("rank") <= k)
    )


def school_attributes(schools: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Schools with their administrative type, location and the state of their municipality."""
    states = dimension(municipalities.select("CO_MUNICIPIO", "SG_UF"))
    return schools.join(states, "CO_MUNICIPIO", "left").select(
        "CO_ESCOLA", "NO_ESCOLA", "SG_UF", "TP_DEPENDENCIA_ADM", "TP_LOCALIZACAO"
    )


def school_means(current: DataFrame, schools: DataFrame, by_year: bool = True, min_present: int = 10) -> DataFrame:
    """Per school (and year): candidates present in all four areas and their mean scores.

    ``mean_objective`` averages each candidate's mean of the four scores. Only
    schools in the registry with at least ``min_present`` such candidates stay.
    """
    all_present = F.lit(True)
    for a in AREAS:
        all_present = all_present & (F.col(presence(a)) == 1)
    objective = sum(F.col(score(a)) for a in AREAS) / len(AREAS)
    keys = ["NU_ANO", "CO_ESCOLA"] if by_year else ["CO_ESCOLA"]
    known = dimension(schools.select("CO_ESCOLA"))
    return (
        current.where(all_present)
        .join(known, "CO_ESCOLA", "left_semi")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_present"),
            F.avg(objective).alias("mean_objective"),
            *[F.avg(score(a)).alias(f"mean_{a.lower()}") for a in AREAS],
        )
        .where(F.col("n_present") >= min_present)
    )


def school_ranking(current: DataFrame, schools: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Schools ranked within state and year by mean objective score; ties share a rank."""
    means = school_means(current, schools)
    attrs = dimension(school_attributes(schools, municipalities).select("CO_ESCOLA", "NO_ESCOLA", "SG_UF"))
    rank = F.rank().over(Window.partitionBy("NU_ANO", "SG_UF").orderBy(F.col("mean_objective").desc()))
    return means.join(attrs, "CO_ESCOLA").select(
        "NU_ANO", "SG_UF", "CO_ESCOLA", "NO_ESCOLA", "n_present", "mean_objective", rank.cast("int").alias("rank")
    )


def top_schools(current: DataFrame, schools: DataFrame, municipalities: DataFrame, k: int = 10) -> DataFrame:
    """The ranked schools with rank at most ``k`` per state and year, ties at the cut kept."""
    return school_ranking(current, schools, municipalities).where(F.col("rank") <= k)


def school_outliers(current: DataFrame, schools: DataFrame, municipalities: DataFrame, z: float = 3.0) -> DataFrame:
    """Ranked schools more than ``z`` sample deviations from their state's school mean in a year."""
    ranked = school_ranking(current, schools, municipalities)
    group = Window.partitionBy("NU_ANO", "SG_UF")
    stats = ranked.select(
        "NU_ANO",
        "SG_UF",
        "CO_ESCOLA",
        "mean_objective",
        F.avg("mean_objective").over(group).alias("_m"),
        F.stddev_samp("mean_objective").over(group).alias("_s"),
    )
    score_z = (F.col("mean_objective") - F.col("_m")) / F.col("_s")
    return stats.where((F.col("_s") > 0) & (F.abs(F.col("mean_objective") - F.col("_m")) > z * F.col("_s"))).select(
        "NU_ANO", "SG_UF", "CO_ESCOLA", "mean_objective", score_z.alias("zscore")
    )


def school_type_gap(current: DataFrame, schools: DataFrame) -> DataFrame:
    """Count and mean sat scores per year and administrative type of the candidate's school."""
    types = dimension(schools.select("CO_ESCOLA", "TP_DEPENDENCIA_ADM"))
    return (
        current.join(types, "CO_ESCOLA")
        .groupBy("NU_ANO", "TP_DEPENDENCIA_ADM")
        .agg(F.count("*").alias("n"), *area_means())
    )


def rural_urban_gap(current: DataFrame, schools: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Urban minus rural mean sat mathematics score per school state and year, where both exist."""
    attrs = dimension(school_attributes(schools, municipalities).select("CO_ESCOLA", "SG_UF", "TP_LOCALIZACAO"))
    maths = F.when(F.col("TP_PRESENCA_MT") == 1, F.col("NU_NOTA_MT"))
    means = (
        current.join(attrs, "CO_ESCOLA")
        .groupBy("SG_UF", "NU_ANO")
        .agg(
            F.avg(F.when(F.col("TP_LOCALIZACAO") == 1, maths)).alias("mean_urban"),
            F.avg(F.when(F.col("TP_LOCALIZACAO") == 2, maths)).alias("mean_rural"),
        )
    )
    return means.where(F.col("mean_urban").isNotNull() & F.col("mean_rural").isNotNull()).withColumn(
        "gap", F.col("mean_urban") - F.col("mean_rural")
    )
