"""The state profile kept current while candidate records stream in.

Each registration counts once, with its latest delivered version (greatest
``loaded_at``, then greatest ``source_file``), whenever that version arrives;
nothing is dropped as late.

``applyInPandasWithState`` keeps, per registration, the version that
currently counts; registrations are grouped into hash buckets so that one
Python call handles many of them with pandas. When a later version arrives it
emits two delta rows: the old version's contribution with sign -1 and the new
one's with sign +1. Each
micro-batch folds its deltas into a per-state totals table (sums and counts,
one row per state), so the work per batch grows with the batch, not with the
history. Totals are written per batch id on top of the previous batch's
totals, so a replayed batch recomputes the same version instead of adding its
deltas twice; the stream's checkpoint records which input files and state
each batch consumed.

Score sums are kept as decimals so that retracting a version removes exactly
what adding it added.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from examlake.schema import PROFILE_COLUMNS
from examlake.streaming.sinks import read_snapshot, write_batch

ID = "NU_INSCRICAO"
SCORES = ("NU_NOTA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC")
VERSION_FIELDS = ("SG_UF_PROVA", "TP_FAIXA_ETARIA", "TP_SEXO", *SCORES)

# Short names of the per-version values kept in state, with their Spark types.
KEPT = (
    ("id", "bigint"),
    ("lt", "bigint"),
    ("sf", "string"),
    ("uf", "string"),
    ("age", "int"),
    ("sex", "string"),
    ("mt", "double"),
    ("cn", "double"),
    ("ch", "double"),
    ("lc", "double"),
)
KEPT_NAMES = tuple(n for n, _ in KEPT)
VALUE_NAMES = ("uf", "age", "sex", "mt", "cn", "ch", "lc")
STATE_SCHEMA = ", ".join(f"{n} array<{t}>" for n, t in KEPT)
DELTA_SCHEMA = (
    "sign int, SG_UF_PROVA string, TP_FAIXA_ETARIA int, TP_SEXO string, "
    "NU_NOTA_MT double, NU_NOTA_CN double, NU_NOTA_CH double, NU_NOTA_LC double"
)
LOWEST = -(2**62)

SUM_TYPE = "decimal(38,6)"


def _latest(rows: pd.DataFrame) -> pd.DataFrame:
    """The latest version of each registration: greatest load time (missing lowest), then file name."""
    order = rows.assign(_lt=rows["lt"].astype(float).fillna(float(LOWEST)), _sf=rows["sf"].fillna(""))
    order = order.sort_values(["id", "_lt", "_sf"], kind="mergesort")
    return order.drop_duplicates("id", keep="last").drop(columns=["_lt", "_sf"])


def _as_list(series: pd.Series, kind: str) -> list:
    convert = {"bigint": int, "int": int, "double": float, "string": str}[kind]
    return [None if v is None or (not isinstance(v, str) and pd.isna(v)) else convert(v) for v in series.tolist()]


def bucket_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For one bucket of registrations: -1 for versions that stop counting, +1 for those that start.

    The state holds the counting version of every registration in the bucket
    as parallel arrays. Each incoming chunk is first cut to its latest
    version per registration, so a registration delivered many times adds
    one row per chunk.
    """
    incoming = _latest(pd.concat([_latest(chunk) for chunk in batches], ignore_index=True))
    if state.exists:
        held = pd.DataFrame({name: values for name, values in zip(KEPT_NAMES, state.get)})
    else:
        held = pd.DataFrame({name: pd.Series(dtype=object) for name in KEPT_NAMES})
    merged = incoming.merge(held, on="id", how="left", suffixes=("", "_old"), indicator=True)
    fresh = (merged["_merge"] == "left_only").to_numpy()
    lt = merged["lt"].astype(float).fillna(float(LOWEST))
    lt_old = merged["lt_old"].astype(float).fillna(float(LOWEST))
    sf, sf_old = merged["sf"].fillna(""), merged["sf_old"].fillna("")
    later = ((lt > lt_old) | ((lt == lt_old) & (sf > sf_old))).to_numpy()
    changed = merged[fresh | later]
    if changed.empty:
        return
    replaced = changed[~fresh[fresh | later]]
    plus = changed[list(VALUE_NAMES)].assign(sign=1)
    minus = replaced[[f"{v}_old" for v in VALUE_NAMES]].set_axis(list(VALUE_NAMES), axis=1).assign(sign=-1)
    kept = pd.concat([held[~held["id"].isin(changed["id"])], changed[list(KEPT_NAMES)]], ignore_index=True)
    state.update(tuple(_as_list(kept[name], kind) for name, kind in KEPT))
    deltas = pd.concat([minus, plus], ignore_index=True)
    deltas["age"] = deltas["age"].astype("Int32")
    yield deltas.rename(
        columns={"uf": "SG_UF_PROVA", "age": "TP_FAIXA_ETARIA", "sex": "TP_SEXO", "mt": "NU_NOTA_MT",
                 "cn": "NU_NOTA_CN", "ch": "NU_NOTA_CH", "lc": "NU_NOTA_LC"}
    )[["sign", *VERSION_FIELDS]]


def version_delta_stream(records: DataFrame, buckets: int = 1024) -> DataFrame:
    """Contribution deltas of a stream of candidate records, one pair per superseded version.

    Registrations are grouped into ``buckets`` state keys by a hash of the
    id, so each Python call handles a bucket of registrations at once; pick
    about one bucket per thousand registrations expected.
    """
    return (
        records.where(F.col(ID).isNotNull())
        .select(
            F.pmod(F.xxhash64(ID), F.lit(buckets)).alias("bucket"),
            F.col(ID).alias("id"),
            F.unix_micros("loaded_at").alias("lt"),
            F.col("source_file").alias("sf"),
            F.col("SG_UF_PROVA").alias("uf"),
            F.col("TP_FAIXA_ETARIA").alias("age"),
            F.col("TP_SEXO").alias("sex"),
            F.col("NU_NOTA_MT").alias("mt"),
            F.col("NU_NOTA_CN").alias("cn"),
            F.col("NU_NOTA_CH").alias("ch"),
            F.col("NU_NOTA_LC").alias("lc"),
        )
        .groupBy("bucket")
        .applyInPandasWithState(bucket_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )


def _signed(cond: Column) -> Column:
    return F.when(cond, F.col("sign")).otherwise(F.lit(0))


def delta_totals(deltas: DataFrame, keys: tuple[str, ...] = ("SG_UF_PROVA",)) -> DataFrame:
    """Sums and counts of a set of deltas, per state or by other ``keys``."""
    sums = [
        F.sum(F.col("sign") * F.col(c).cast(SUM_TYPE)).alias(f"sum_{c}") for c in ("TP_FAIXA_ETARIA", *SCORES)
    ]
    counts = [F.sum(_signed(F.col(c).isNotNull())).cast("bigint").alias(f"n_{c}") for c in ("TP_FAIXA_ETARIA", *SCORES)]
    return deltas.groupBy(*keys).agg(
        *sums,
        *counts,
        F.sum(_signed(F.col("TP_SEXO") == "M")).cast("bigint").alias("count_m"),
        F.sum(_signed(F.col("TP_SEXO") == "F")).cast("bigint").alias("count_f"),
    )


def fold_totals(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Previous totals plus a batch's deltas, per state (NULL state kept as a key)."""
    fresh = delta_totals(deltas)
    if previous is None:
        return fresh
    value_cols = [c for c in fresh.columns if c != "SG_UF_PROVA"]
    both = previous.unionByName(fresh)
    return both.groupBy("SG_UF_PROVA").agg(*[F.sum(c).cast(fresh.schema[c].dataType).alias(c) for c in value_cols])


def profile_from_totals(totals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The state profile from running totals: non-NULL states with both sex codes, after the columns ``keep``."""
    def mean(c: str) -> Column:
        return F.when(F.col(f"n_{c}") > 0, F.col(f"sum_{c}").cast("double") / F.col(f"n_{c}"))

    return totals.where(F.col("SG_UF_PROVA").isNotNull() & (F.col("count_m") > 0) & (F.col("count_f") > 0)).select(
        *keep,
        "SG_UF_PROVA",
        mean("TP_FAIXA_ETARIA").alias("med_nu_idade"),
        "count_m",
        "count_f",
        mean("NU_NOTA_MT").alias("med_mt"),
        mean("NU_NOTA_CN").alias("med_cn"),
        mean("NU_NOTA_CH").alias("med_ch"),
        mean("NU_NOTA_LC").alias("med_lc"),
    ).select(*keep, *PROFILE_COLUMNS)


def start_state_profile(records: DataFrame, totals_root: str, checkpoint: str, buckets: int = 1024) -> StreamingQuery:
    """Start the stream: deltas per arriving batch folded into ``totals_root``; drains what is available."""
    spark = records.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        previous = read_snapshot(spark, totals_root, before=batch_id)
        write_batch(fold_totals(previous, batch), totals_root, batch_id)

    return (
        version_delta_stream(records, buckets)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_profile(spark: SparkSession, totals_root: str) -> DataFrame:
    """The state profile as of the newest completed batch."""
    totals = read_snapshot(spark, totals_root)
    if totals is None:
        raise RuntimeError(f"no batch has completed under {totals_root}")
    return profile_from_totals(totals)


def stream_state_profile(records: DataFrame, totals_root: str, checkpoint: str) -> DataFrame:
    """Run the stream over everything available now and return the profile it leaves."""
    query = start_state_profile(records, totals_root, checkpoint)
    query.awaitTermination()
    return current_profile(records.sparkSession, totals_root)

