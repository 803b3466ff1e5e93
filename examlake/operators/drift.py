"""How far each delivered file's values lie from the rest of its exam year.

Values are counted per file first; everything after works on these counts. A
distance is 0 when both sides have the same shares and 1 when they have nothing
in common:

* for codes, half the summed difference between the shares of each value, which
  equals the sum of the file's surplus over the values it holds, so values that
  a file lacks need no rows;
* for scores, the greatest difference between the shares of scores up to any
  point. It is reached at, or just before, a score that the file holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.schema import AREAS, score

CODES = ("SG_UF_PROVA", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA", "TP_ST_CONCLUSAO", "Q001", "Q006", "Q025")
SCORES = tuple(score(area) for area in AREAS)
DELIVERY = ("NU_ANO", "source_file", "column_name")


def value_counts(records: DataFrame) -> DataFrame:
    """Rows per delivery, column and value: codes in ``code``, scores in ``number``."""
    values = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("code"), F.lit(None).cast("double").alias("number"))
        for c in CODES
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("code"), F.col(c).alias("number"))
        for c in SCORES
    ]
    return (
        records.select("NU_ANO", "source_file", F.inline(F.array(*values)))
        .groupBy(*DELIVERY, "code", "number")
        .agg(F.count("*").alias("n"))
    )


def delivery_value_drift(records: DataFrame) -> DataFrame:
    """Per delivery and column, the distance of its values from the other rows of its exam year.

    A missing code is a value of its own, missing scores are left out. The
    distance is NULL when the delivery or the rest of the year has no values.
    """
    is_score = F.col("column_name").isin(*SCORES)
    counts = value_counts(records).withColumn("used", F.when(~is_score | F.col("number").isNotNull(), F.col("n")).otherwise(0))
    column = Window.partitionBy("NU_ANO", "column_name")
    year = (
        counts.groupBy("NU_ANO", "column_name", "code", "number")
        .agg(F.sum("used").alias("year_n"))
        .withColumn("year_upto", F.sum("year_n").over(column.orderBy("number", "code")))
        .withColumn("year_total", F.sum("year_n").over(column))
    )
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"y.{c}")) for c in ("NU_ANO", "column_name", "code", "number")]
    delivery = Window.partitionBy(*DELIVERY)
    own = (
        counts.withColumn("upto", F.sum("used").over(delivery.orderBy("number", "code")))
        .withColumn("total", F.sum("used").over(delivery))
    )
    both = own.alias("d").join(year.alias("y"), same).select("d.*", "year_n", "year_upto", "year_total")
    rest = F.col("year_total") - F.col("total")

    def lead(own_rows, year_rows):
        """By how much the delivery's share of some rows exceeds the share in the rest of the year."""
        return F.try_divide(own_rows, F.col("total")) - F.try_divide(year_rows - own_rows, rest)

    at = lead(F.col("upto"), F.col("year_upto"))
    before = lead(F.col("upto") - F.col("used"), F.col("year_upto") - F.col("year_n"))
    surplus = F.greatest(lead(F.col("used"), F.col("year_n")), F.lit(0.0))
    comparable = (F.col("total") > 0) & (rest > 0)
    return (
        both.select(
            *DELIVERY,
            "n",
            F.when(comparable & ~is_score, surplus).alias("surplus"),
            F.when(comparable & is_score & (F.col("used") > 0), F.greatest(at, -before, F.lit(0.0))).alias("gap"),
        )
        .groupBy(*DELIVERY)
        .agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum("surplus"), F.max("gap")).alias("distance"))
    )
