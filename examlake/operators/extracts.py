"""Row-wise extracts of candidate records: masking, projections, filters, labels.

None of these shuffles: each is one projection (and at most one filter) that
Catalyst collapses into a single pass over a pruned scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.masking import (
    cast_string,
    concat_literals,
    mask_identifier,
    substring_slice,
)

ID = "NU_INSCRICAO"


def derive_mask_columns(df: DataFrame, id_col: str = ID) -> DataFrame:
    """Append the id's text, its characters 5 to 8, and the masked id, each built on the one before."""
    return (
        df.withColumn("inscricao_string", cast_string(id_col))
        .withColumn("inscricao_menor", substring_slice("inscricao_string"))
        .withColumn(
            "inscricao_oculta",
            concat_literals(F.lit("*****"), F.col("inscricao_menor"), F.lit("***")),
        )
    )


def masked_extract(candidates: DataFrame, keep_raw_id: bool = True) -> DataFrame:
    """Per candidate: id (unless dropped), masked id, mathematics score and test state.

    ``keep_raw_id=False`` leaves the raw id out, so no column identifies the
    candidate directly.
    """
    cols = [mask_identifier(ID).alias("inscricao_oculta"), F.col("NU_NOTA_MT"), F.col("SG_UF_PROVA")]
    if keep_raw_id:
        cols.insert(0, F.col(ID))
    return candidates.select(*cols)


def project_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def test_site_label(df: DataFrame) -> DataFrame:
    """State code, ``-`` and municipality code as one label; NULL when a part is NULL."""
    return df.select(
        ID,
        "SG_UF_PROVA",
        "CO_MUNICIPIO_PROVA",
        concat_literals("SG_UF_PROVA", F.lit("-"), cast_string("CO_MUNICIPIO_PROVA")).alias("local_prova"),
    )
