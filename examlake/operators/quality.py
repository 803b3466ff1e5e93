"""Data-quality checks on candidate records against domain rules and registries.

Registries (municipalities, schools, answer keys) are reduced to the key sets
a check needs and joined with a size-checked broadcast, so checking a record
never shuffles the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.text import normalised_name
from examlake.operators.joins import dimension
from examlake.schema import AREAS, presence, score

ID = "NU_INSCRICAO"
COMPONENTS = tuple(f"NU_NOTA_COMP{i}" for i in range(1, 6))


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return dimension(keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True)))


def essay_total_mismatch(df: DataFrame) -> Column:
    """All five marks and the total present, and the total differs from the marks' sum."""
    comp_sum = sum(F.col(c) for c in COMPONENTS)
    present = F.lit(True)
    for c in (*COMPONENTS, "NU_NOTA_REDACAO"):
        present = present & F.col(c).isNotNull()
    return present & (F.col("NU_NOTA_REDACAO") != comp_sum)


def essay_total_consistency(records: DataFrame) -> DataFrame:
    """Records whose essay total disagrees with the sum of its five competence marks."""
    comp_sum = sum(F.col(c) for c in COMPONENTS)
    return records.where(essay_total_mismatch(records)).select(
        ID, "NU_NOTA_REDACAO", comp_sum.alias("comp_sum"), "source_file", "loaded_at"
    )


def _score_rule_broken() -> Column:
    broken = F.lit(False)
    for a in AREAS:
        p, s = F.col(presence(a)), F.col(score(a))
        bad = (s.isNull() & p.isin(1, 2)) | (s.isNotNull() & (p == 0)) | (s < 0) | (s > 1000)
        broken = broken | F.coalesce(bad, F.lit(False))
    return broken


def rule_violations(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Records with ``rules``: the names of the domain rules each breaks (empty when none)."""
    states = _known(municipalities.select(F.col("SG_UF").alias("SG_UF_PROVA")), "SG_UF_PROVA", "_known_state")
    codes = _known(
        municipalities.select(F.col("CO_MUNICIPIO").alias("CO_MUNICIPIO_PROVA")), "CO_MUNICIPIO_PROVA", "_known_code"
    )
    checked = records.join(states, "SG_UF_PROVA", "left").join(codes, "CO_MUNICIPIO_PROVA", "left")
    rules = {
        "id": F.col(ID).isNull() | ~F.col(ID).cast("string").rlike("^[0-9]{12}$"),
        "state": F.col("_known_state").isNull(),
        "municipality": F.col("_known_code").isNull(),
        "sex": ~F.coalesce(F.col("TP_SEXO").isin("M", "F"), F.lit(False)),
        "age_band": ~F.coalesce(F.col("TP_FAIXA_ETARIA").between(1, 20), F.lit(False)),
        "score": _score_rule_broken(),
        "essay_total": F.coalesce(essay_total_mismatch(records), F.lit(False)),
    }
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda r: r.isNotNull()
    )
    return checked.select(*records.columns, broken.alias("rules"))


def validate_records(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per record and rule it breaks: id, source file, load time and rule name."""
    return (
        rule_violations(records, municipalities)
        .select(ID, "source_file", "loaded_at", F.explode("rules").alias("rule"))
    )


def orphan_references(
    records: DataFrame, municipalities: DataFrame, schools: DataFrame, answer_keys: DataFrame
) -> DataFrame:
    """Per code column: rows with a NULL code and rows whose code is missing from its registry."""
    refs = {
        "CO_MUNICIPIO_PROVA": municipalities.select(F.col("CO_MUNICIPIO").alias("_k")),
        "CO_ESCOLA": schools.select(F.col("CO_ESCOLA").alias("_k")),
        **{f"CO_PROVA_{a}": answer_keys.select(F.col("CO_PROVA").alias("_k")) for a in AREAS},
    }
    checked = records.select(*refs)
    for col, ref in refs.items():
        known = _known(ref.select(F.col("_k").alias(col)), col, f"_in_{col}")
        checked = checked.join(known, col, "left")
    wide = checked.agg(
        *[
            agg
            for col in refs
            for agg in (
                F.count_if(F.col(col).isNull()).alias(f"null_{col}"),
                F.count_if(F.col(col).isNotNull() & F.col(f"_in_{col}").isNull()).alias(f"orphan_{col}"),
            )
        ]
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("code_column"),
                        F.col(f"null_{col}").alias("n_null"),
                        F.col(f"orphan_{col}").alias("n_orphan"),
                    )
                    for col in refs
                ]
            )
        ).alias("r")
    ).select("r.code_column", "r.n_null", "r.n_orphan")


def municipality_names(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Typed municipality names against the registry, per distinct (code, typed name).

    ``exact`` compares code points; ``normalized`` compares after composing,
    stripping accents, case folding, trimming and collapsing white space. The
    normalising runs only on the distinct pairs, never per record.
    """
    pairs = records.where(F.col("CO_MUNICIPIO_PROVA").isNotNull()).groupBy(
        "CO_MUNICIPIO_PROVA", "NO_MUNICIPIO_PROVA"
    ).agg(F.count("*").alias("n_rows"))
    registry = dimension(
        municipalities.select(F.col("CO_MUNICIPIO").alias("CO_MUNICIPIO_PROVA"), "NO_MUNICIPIO")
    )
    return pairs.join(registry, "CO_MUNICIPIO_PROVA").select(
        "CO_MUNICIPIO_PROVA",
        "NO_MUNICIPIO_PROVA",
        "NO_MUNICIPIO",
        "n_rows",
        F.coalesce(F.col("NO_MUNICIPIO_PROVA") == F.col("NO_MUNICIPIO"), F.lit(False)).alias("exact"),
        F.coalesce(
            normalised_name(F.col("NO_MUNICIPIO_PROVA")) == normalised_name(F.col("NO_MUNICIPIO")), F.lit(False)
        ).alias("normalized"),
    )
