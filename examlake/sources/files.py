"""Delimited-text and Parquet sources and the overwrite sink.

``read_csv`` reads a directory of ``;``-delimited files with headers;
``schema_table`` reports a schema as rows; ``read_parquet`` reads a dataset,
optionally merging compatible file schemas; ``write_parquet`` replaces a
dataset whole and refuses to overwrite a dataset its own input reads from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class OverlappingWriteError(ValueError):
    """The target of a write is also one of its sources."""


class DatasetLostError(RuntimeError):
    """An overwrite failed after the previous content was cleared."""


class ConflictingTypesError(ValueError):
    """Datasets give one column types that no common type holds exactly."""


class DamagedCopyError(RuntimeError):
    """A stored dataset does not hold the rows that were written to it."""


def read_csv(
    spark: SparkSession,
    uri: str,
    sep: str = ";",
    schema: T.StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read every delimited file below ``uri`` as one table.

    With ``schema`` the columns are typed as declared and the data is read
    once; without it types are inferred from all values, which costs an extra
    distributed pass over the files.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(uri)


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows ``(ordinal, name, type)``, ordinal from 1."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, name string, type string")


def read_parquet(spark: SparkSession, uri: str | list[str], merge_schema: bool = False) -> DataFrame:
    """Read a Parquet dataset, or several as one table.

    With ``merge_schema`` files whose column sets differ are read as one table
    holding the union of their columns (missing ones NULL); a column whose type
    differs between files makes the read fail instead of silently widening.
    """
    uris = [uri] if isinstance(uri, str) else list(uri)
    return spark.read.option("mergeSchema", merge_schema).parquet(*uris)


# Types that hold every value of the types before them.
_WIDER = (
    (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()),
    (T.ByteType(), T.ShortType(), T.IntegerType(), T.DoubleType()),
    (T.FloatType(), T.DoubleType()),
)


def widest_schema(schemas: Iterable[T.StructType]) -> T.StructType:
    """All columns of ``schemas``, each with the narrowest type that holds its values in all of them."""
    found: dict[str, T.DataType] = {}
    for field in (field for schema in schemas for field in schema):
        known, new = found.setdefault(field.name, field.dataType), field.dataType
        if known != new:
            wider = [max(known, new, key=order.index) for order in _WIDER if known in order and new in order]
            if not wider:
                raise ConflictingTypesError(f"{field.name} is {known.simpleString()} and {new.simpleString()}")
            found[field.name] = wider[0]
    return T.StructType([T.StructField(name, kind) for name, kind in found.items()])


def read_widened(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Several Parquet datasets as one table, numbers widened where the datasets' types differ.

    Each dataset has one schema of its own. All are read in a single scan with
    the common schema, so filters and column pruning still reach the files;
    columns that a dataset lacks are NULL. Text against a number, or a long
    against a double, raises ConflictingTypesError.
    """
    return spark.read.schema(widest_schema(spark.read.parquet(uri).schema for uri in uris)).parquet(*uris)


def _qualified(spark: SparkSession, path) -> str:
    """The full name of a Hadoop path: relative ones resolved, nothing escaped."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path.getFileSystem(conf).makeQualified(path).toString().rstrip("/")


def reads_from(df: DataFrame, uri: str) -> bool:
    """True when any file scanned by ``df`` lies inside ``uri``."""
    spark = df.sparkSession
    jvm = spark._jvm
    target = _qualified(spark, jvm.org.apache.hadoop.fs.Path(uri)) + "/"
    folders = {name.rsplit("/", 1)[0] for name in df.inputFiles()}
    paths = (jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder)) for folder in folders)
    return any(f"{_qualified(spark, path)}/".startswith(target) for path in paths)


def files_digest(files: DataFrame) -> str:
    """One name for a set of files, given as ``path, length, modified``; any change gives another."""
    line = F.xxhash64("path", "length", "modified").cast("decimal(38,0)")
    found = files.agg(F.count("*").alias("n"), F.sum(line).alias("total")).first()
    return hashlib.sha256(f"{found.n} {found.total}".encode()).hexdigest()[:16]


def input_digest(df: DataFrame) -> str:
    """The digest of all files scanned by ``df``; Spark lists them, not the driver one by one."""
    paths = [as_glob(unquote(name)) for name in df.inputFiles()]
    if not paths:
        raise ValueError("the input reads no files, so its version is unknown")
    listed = df.sparkSession.read.format("binaryFile").load(paths)
    return files_digest(listed.select("path", "length", F.col("modificationTime").alias("modified")))


def as_glob(path: str) -> str:
    """A path that Spark's readers take literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def write_parquet(df: DataFrame, uri: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the dataset at ``uri`` with the rows of ``df``.

    Spark clears the target before writing, so a target that the input reads
    from would be destroyed mid-read; that is refused up front. If the write
    fails the target is reported lost: rerun the step from its inputs.
    """
    if reads_from(df, uri):
        raise OverlappingWriteError(f"refusing to overwrite {uri}: the result reads from it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(uri)
    except Exception as exc:
        raise DatasetLostError(
            f"writing {uri} failed and its previous content may be gone; rerun the step"
        ) from exc


def _row_digest(columns: list[str]) -> list[Column]:
    """Number of rows and the sum of their hashes, which does not depend on their order.

    Column positions are hashed too, since the hash passes over NULLs.
    """
    cells = [F.struct(F.lit(i), F.col(f"`{name}`").isNull(), F.col(f"`{name}`")) for i, name in enumerate(columns)]
    return [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cells).cast("decimal(38,0)")).alias("total")]


def copy_checked(df: DataFrame, uri: str) -> DataFrame:
    """Replace the dataset at ``uri`` with ``df``, compare what is stored with what was written, and return it.

    The digest of the written rows is taken while they are written, so the
    result is computed once; the stored copy is read once more. A copy that
    differs in any value raises DamagedCopyError.
    """
    written = Observation()
    write_parquet(df.observe(written, *_row_digest(df.columns)), uri)
    stored = df.sparkSession.read.schema(df.schema).parquet(uri)
    check_copy(stored, written.get)
    return stored


def check_copy(stored: DataFrame, written: dict) -> None:
    """Raise DamagedCopyError unless ``stored`` has the digest ``written``."""
    found = stored.agg(*_row_digest(stored.columns)).first().asDict()
    if found != written:
        raise DamagedCopyError(f"{written['n']} rows were written, {found['n']} are stored, or their values differ")
