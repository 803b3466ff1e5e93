"""The whole dataflow, landing files to published tables, restartable.

``refresh`` runs these steps in order over one lake:

1. ``candidates``: convert the landing files into the typed processing
   dataset (with quarantine and schema), as in ``ingest.convert_landing``;
2. ``state_summary``: one aggregate per state (NULL state included) holding
   all seven measures, computed in a single scan and shuffle and stored;
3. ``uf_idade``, ``uf_sexo``, ``uf_notas``: the three intermediate summaries,
   each a filter and projection of the stored summary;
4. ``masked_extract`` and ``state_profile``: the consumer datasets;
5. ``publish``: both consumer datasets registered as catalog tables.

The lake has two places for versions of all datasets, and a run works in the one that is
not published. A journal there names the version of the input files (by their
names, sizes and times of change) and the steps whose writes succeeded. A run on the same version
skips those steps and redoes the rest, overwriting whatever a stopped run left
half written. Publishing comes last and switches both tables at once; until then they
show the version published before. Storage stays constant: the published version, and the
one before it until the next run needs its place.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from examlake.operators import aggregates as agg
from examlake.operators.extracts import masked_extract
from examlake.plans.ingest import CANDIDATES, convert_landing
from examlake.plans.profile import (
    MASKED_EXTRACT,
    STATE_PROFILE,
    UF_AGE,
    UF_SCORES,
    UF_SEX,
    catalog_location,
)
from examlake.sources import landing
from examlake.sources.files import files_digest, input_digest, read_parquet, write_parquet
from examlake.sources.lake import Lake, scratch_lake
from examlake.sources.releases import PLACES, Releases
from examlake.sources.tables import read_table
from examlake.schema import PROFILE_COLUMNS

STATE_SUMMARY = "intermediate/uf_summary"
LAKE_DATABASE = "examlake_lake"
_OWNER = "version"

STEPS = (
    "candidates",
    "state_summary",
    "uf_idade",
    "uf_sexo",
    "uf_notas",
    "masked_extract",
    "state_profile",
    "publish",
)


def lake_place(lake: Lake, place: str) -> Lake:
    """One of the two places for a whole version of the lake's datasets."""
    return Lake(lake.landing, lake.uri("processing", f"versions/{place}"), lake.uri("consumer", f"versions/{place}"))


def lake_releases(spark: SparkSession, lake: Lake) -> Releases:
    """The published versions of a refreshed lake."""
    return Releases(spark, lake.uri("consumer", "versions"), LAKE_DATABASE, f"{catalog_location(lake)}_lake")


def input_version(lines: DataFrame, manifest: DataFrame) -> str:
    """Name of the present version of the files that both inputs read."""
    return f"{input_digest(lines)}-{input_digest(manifest)}"


def version_place(spark: SparkSession, lake: Lake, version: str) -> str:
    """The place where work on a version has begun, or else the free one."""
    for place in PLACES:
        if version in Journal.versions(spark, lake_place(lake, place)):
            return place
    return lake_releases(spark, lake).free_place()


class Journal:
    """Completed steps of a job, one small marker dataset per step.

    The markers are listed once when a run starts; each step then records its
    own marker after its write has succeeded. With a ``version``, steps
    recorded for another version do not count, and the version is recorded before any step
    replaces what the other one wrote.
    """

    def __init__(self, spark: SparkSession, lake: Lake, version: str = ""):
        self.spark, self.version = spark, version
        self.root = self._root(lake)
        found = self._read(spark, self.root)
        self.finished = {step for step, v in found.items() if v == version}
        if version and found.get(_OWNER) != version:
            self.finished = set()
            self.record(_OWNER)

    @staticmethod
    def _root(lake: Lake) -> str:
        return lake.uri("processing", "finished_steps")

    @staticmethod
    def _read(spark: SparkSession, root: str) -> dict[str, str]:
        try:
            markers = spark.read.parquet(f"{root}/*")
        except AnalysisException:
            return {}
        return {r.step: r.version for r in markers.select("step", "version").collect()}

    @classmethod
    def versions(cls, spark: SparkSession, lake: Lake) -> set[str]:
        """The version that the journal of ``lake`` belongs to, if it has one."""
        found = cls._read(spark, cls._root(lake))
        return {found[_OWNER]} if _OWNER in found else set()

    def done(self, step: str) -> bool:
        return step in self.finished

    def record(self, step: str) -> None:
        row = [(step, self.version, datetime.now(timezone.utc).replace(tzinfo=None))]
        marker = self.spark.createDataFrame(row, "step string, version string, finished_at timestamp")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{step}")
        self.finished.add(step)


def state_summary(candidates: DataFrame) -> DataFrame:
    """All seven per-state measures in one aggregate, the NULL state included, unfiltered."""
    return candidates.groupBy(agg.STATE).agg(
        F.avg("TP_FAIXA_ETARIA").alias("med_nu_idade"),
        *agg.category_count_columns("TP_SEXO", agg.SEX_CODES),
        *[F.avg(col).alias(alias) for alias, col in agg.SCORE_MEANS.items()],
    )


def _has_state() -> F.Column:
    return F.col(agg.STATE).isNotNull()


def _both_codes() -> F.Column:
    return agg.all_positive(list(agg.SEX_CODES))


def refresh(
    spark: SparkSession,
    lake: Lake,
    lines: DataFrame,
    manifest: DataFrame,
    until: str | None = None,
    version: str | None = None,
) -> dict[str, DataFrame]:
    """Run (or resume) the dataflow; returns every dataset read back from the lake.

    ``until`` stops after the named step, leaving the rest for a later run.
    ``version`` names the present version of the inputs; by default it is taken from the files they read.
    """
    if until is not None and until not in STEPS:
        raise ValueError(f"unknown step {until!r}; steps are {STEPS}")
    version = version or input_version(lines, manifest)
    releases, place = lake_releases(spark, lake), version_place(spark, lake, version)
    lake = lake_place(lake, place)
    journal = Journal(spark, lake, version)
    uris = {
        "candidates": lake.uri("processing", CANDIDATES),
        "state_summary": lake.uri("processing", STATE_SUMMARY),
        "uf_idade": lake.uri("processing", UF_AGE),
        "uf_sexo": lake.uri("processing", UF_SEX),
        "uf_notas": lake.uri("processing", UF_SCORES),
        "masked_extract": lake.uri("consumer", MASKED_EXTRACT),
        "state_profile": lake.uri("consumer", STATE_PROFILE),
    }

    def read(step: str) -> DataFrame:
        return read_parquet(spark, uris[step])

    builders = {
        "candidates": lambda: convert_landing(spark, lines, manifest, lake),
        "state_summary": lambda: write_parquet(state_summary(read("candidates")), uris["state_summary"]),
        "uf_idade": lambda: write_parquet(
            read("state_summary").select(agg.STATE, "med_nu_idade"), uris["uf_idade"]
        ),
        "uf_sexo": lambda: write_parquet(
            read("state_summary").where(_has_state() & _both_codes()).select(agg.STATE, "count_m", "count_f"),
            uris["uf_sexo"],
        ),
        "uf_notas": lambda: write_parquet(
            read("state_summary").where(_has_state()).select(agg.STATE, *agg.SCORE_MEANS),
            uris["uf_notas"],
        ),
        "masked_extract": lambda: write_parquet(masked_extract(read("candidates")), uris["masked_extract"]),
        "state_profile": lambda: write_parquet(
            read("state_summary").where(_has_state() & _both_codes()).select(*PROFILE_COLUMNS),
            uris["state_profile"],
        ),
        "publish": lambda: releases.publish(
            place, version, {name: uris[name] for name in (MASKED_EXTRACT, STATE_PROFILE)}
        ),
    }
    for step in STEPS:
        if step == "publish" or not journal.done(step):
            builders[step]()
            journal.record(step)
        if step == until:
            break
    return {step: read(step) for step in uris if journal.done(step)}


def refresh_landing_zone(
    spark: SparkSession, lake: Lake, manifest: DataFrame, until: str | None = None
) -> dict[str, DataFrame]:
    """Refresh from the files delivered in the lake's landing zone (paths relative to it name the files)."""
    zone = lake.zone("landing")
    version = f"{files_digest(landing.delivered_files(spark, zone))}-{input_digest(manifest)}"
    return refresh(spark, lake, landing.lines_from_files(spark, zone, manifest), manifest, until, version)


def lake_refresh_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The whole dataflow from landing files; returns the published state profile read by name."""
    lake = lake or scratch_lake(spark, "refresh")
    lines = read_table(spark, data_dir, "landing_lines")
    manifest = read_table(spark, data_dir, "landing_manifest")
    refresh(spark, lake, lines, manifest)
    return lake_releases(spark, lake).table(STATE_PROFILE)


def release_records(spark: SparkSession, lake: Lake, records: DataFrame, label: str) -> None:
    """Publish the masked extract and the state profile of ``records`` together, as the release ``label``."""
    lake_releases(spark, lake).release(
        label, {MASKED_EXTRACT: masked_extract(records), STATE_PROFILE: agg.state_profile(records)}
    )


def released_profiles(spark: SparkSession, lake: Lake) -> DataFrame:
    """The state profiles of all releases still kept: ``release, is_published`` and the profile's columns."""
    releases = lake_releases(spark, lake)
    found = [
        releases.read(place, STATE_PROFILE).select(
            F.lit(label).alias("release"), F.lit(published).alias("is_published"), *PROFILE_COLUMNS
        )
        for label, place, published in releases.kept()
    ]
    if not found:
        raise RuntimeError("nothing has been released in this lake")
    return reduce(DataFrame.unionByName, found)
