"""Apply a function of a whole column to a DataFrame, Arrow batch by batch."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUP_CHARS = 1 << 20


def map_column(
    df: DataFrame,
    column: str,
    function: Callable[[pa.Array], Sequence],
    results: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add what ``function`` finds in each value of a column of ``df``.

    ``function`` takes one batch of the column (NULL as given) and returns a
    list or array per result column of ``results`` (a DDL string), in that order
    and of the batch's length. The output has two structs: ``row`` with the columns
    ``keep`` (all by default) and ``found`` with the results, so no name of the
    input can clash with a result.
    """
    keep = df.columns if keep is None else list(keep)
    found = T._parse_datatype_string(results)
    kept = T.StructType([df.schema[name] for name in keep])
    schema = T.StructType([T.StructField("row", kept), T.StructField("found", found)])
    names = found.fieldNames()

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(field.dataType) for field in found]
        for batch in batches:
            values = function(batch.column(1))
            arrays = [
                v.cast(t) if isinstance(v, pa.Array) else pa.array(v, type=t)
                for v, t in zip(values, types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.StructArray.from_arrays(arrays, names=names)], ["row", "found"]
            )

    row = F.struct(*[F.col(f"`{name}`") for name in keep]).alias("row")
    return df.select(row, F.col(f"`{column}`").alias("value")).mapInArrow(run, schema)


def text_groups(texts: Iterable[str], group_chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive whole texts in groups of about ``group_chars``; a longer text ends its group."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= group_chars:
            yield group
            group, size = [], 0
    if group:
        yield group


@contextmanager
def no_collection() -> Iterator[None]:
    """Leave out Python's search for reference cycles while many small objects without any are made."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()
