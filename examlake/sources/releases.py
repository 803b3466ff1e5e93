"""Several datasets published together, in constant storage.

A release is one version of some datasets, each in a folder of its own. There are two
places for releases, and a new one is always written to the place that is not
published: readers keep their files while it is written, a failed write changes
nothing they see, and the release before the last gives way to the new one.

One catalog view names the folders of the published release and holds the rows of all its
datasets, so replacing that view switches them together, in one step of the catalog. Each
dataset's own name is a view on its part of it and follows new columns. Spark
resolves both to a plain scan of the folder. A lake has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.sources.catalog import _quote, ensure_database
from examlake.sources.files import read_parquet, write_parquet

PLACES = ("a", "b")
CURRENT = "current_release"


class Releases:
    """The releases below ``root``, published in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str, database_location: str | None = None):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        ensure_database(spark, database, database_location)
        self._current = f"{_quote(database)}.{_quote(CURRENT)}"

    def _published(self) -> dict[str, str]:
        """What the catalog says of the published release; empty if it has none below this root."""
        if not self.spark.catalog.tableExists(f"{self.database}.{CURRENT}"):
            return {}
        found = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self._current}").collect()}
        return found if found.get("release.root") == self.root else {}

    def free_place(self) -> str:
        """The place for the next release. What it holds is no longer listed from now on."""
        found = self._published()
        if "release.previous" in found:
            self.spark.sql(f"ALTER VIEW {self._current} UNSET TBLPROPERTIES IF EXISTS ('release.previous')")
        return PLACES[1] if found.get("release.place") == PLACES[0] else PLACES[0]

    def kept(self) -> list[tuple[str, str, bool]]:
        """Readable releases as label, place and whether it is the published one."""
        found = self._published()
        if not found:
            return []
        place = found["release.place"]
        releases = [(found["release.label"], place, True)]
        if "release.previous" in found:
            releases.append((found["release.previous"], PLACES[place == PLACES[0]], False))
        return releases

    def uri(self, place: str, name: str) -> str:
        return f"{self.root}/{place}/{name}"

    def read(self, place: str, name: str) -> DataFrame:
        """A dataset of a release that is still kept."""
        return read_parquet(self.spark, self.uri(place, name))

    def publish(self, place: str, label: str, uris: dict[str, str]) -> None:
        """Show the written datasets ``uris`` (name to folder) in place of the last release, all at once."""
        before = self._published()
        types = {
            name: ", ".join(f"{_quote(f.name)}: {f.dataType.simpleString()}" for f in read_parquet(self.spark, uri).schema)
            for name, uri in uris.items()
        }
        parts = [
            "SELECT "
            + ", ".join(
                f"struct(*) AS {_quote(other)}" if other == name else f"CAST(NULL AS STRUCT<{kind}>) AS {_quote(other)}"
                for other, kind in types.items()
            )
            + f" FROM parquet.{_quote(uri)}"
            for name, uri in uris.items()
        ]
        facts = {"release.root": self.root, "release.place": place, "release.label": label}
        if before and before["release.place"] != place:
            facts["release.previous"] = before["release.label"]
        elif "release.previous" in before:
            facts["release.previous"] = before["release.previous"]
        properties = ", ".join(f"{_text(key)} = {_text(value)}" for key, value in facts.items())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._current} TBLPROPERTIES ({properties}) WITH SCHEMA EVOLUTION AS "
            + " UNION ALL ".join(parts)
        )
        for name in uris:
            column = _quote(name)
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {_quote(self.database)}.{column} WITH SCHEMA EVOLUTION AS "
                f"SELECT {column}.* FROM {self._current} WHERE {column} IS NOT NULL"
            )

    def release(self, label: str, datasets: dict[str, DataFrame]) -> None:
        """Write all datasets, then publish them together."""
        place = self.free_place()
        uris = {name: self.uri(place, name) for name in datasets}
        for name, df in datasets.items():
            write_parquet(df, uris[name])
        self.publish(place, label, uris)

    def table(self, name: str) -> DataFrame:
        """A published dataset, read by name."""
        return self.spark.table(f"{_quote(self.database)}.{_quote(name)}")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
