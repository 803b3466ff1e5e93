"""Whitening of embeddings with distributed block matrices.

Entries are rounded down to steps of 1/64 and counted as whole numbers, so sums and
the scatter matrix are exact whatever the order of addition. The rows, less a
whole number near their mean, form the blocks of an MLlib ``BlockMatrix``. Its
transpose times itself gives the scatter, whose eigenvectors are found locally (its
size depends on the dimensions only), and one more product projects all rows.

Rows whose vector is NULL, or holds NULL, NaN or an infinite entry, are left out,
and so are vectors of another length than the most common one (the shortest of
these in a tie). Repeated rows count as often as they occur and get equal results. Only
the named columns are read, so others may have any name. Directions without any
variance cannot be scaled and are left out; without usable rows the result is empty.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlake.llm.storage import stored

STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 32
BLOCK_ROWS = 2048
BLOCK_COLUMNS = 1024
#: Blocks multiplied and summed in one task of a transpose product.
BLOCKS_PER_TASK = 16


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows with a whole finite vector of the usual length."""
    limit = F.lit(float("inf"))
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    found = df.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector")).where(
        (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < limit), F.lit(False)))
    )
    usual = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.where(F.size("vector") == (usual["size"] if usual else 0))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows in blocks: ``ids``, ``values`` (whole numbers, packed, row by row) and their sums."""
    ids = T.ArrayType(vectors.schema["id"].dataType)
    schema = T.StructType(
        [
            T.StructField("ids", ids),
            T.StructField("values", T.BinaryType()),
            T.StructField("sums", T.ArrayType(T.LongType())),
        ]
    )

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                flat = part.column(1).flatten().to_numpy(zero_copy_only=False)
                x = np.floor(STEPS * flat).astype(np.int64).reshape(part.num_rows, -1)
                small = np.promote_types(np.min_scalar_type(x.min()), np.min_scalar_type(x.max()))
                small = x.astype(small if small.kind == "i" else np.int64)
                ids = pa.ListArray.from_arrays([0, part.num_rows], part.column(0))
                values = [pa.array([small.tobytes()], pa.binary()), pa.array([x.sum(axis=0) + SHIFT * len(x)])]
                yield pa.RecordBatch.from_arrays([ids, *values], schema.names)

    return vectors.select("id", "vector").mapInArrow(pack, schema)


def _numbers(values: bytes, rows: int, size: int) -> np.ndarray:
    """The whole numbers of a stored block, one row per vector."""
    kind = f"<i{len(values) // (rows * size)}"
    return np.frombuffer(values, dtype=kind).reshape(rows, size).astype(np.int64)


def _transpose_product(matrix: BlockMatrix, n_blocks: int) -> np.ndarray:
    """``matrix`` transposed times itself, summed in many tasks.

    The Python method has no argument for the number of tasks that share the
    long side of the product and would send every block to one; the method behind it has.
    """
    java = matrix._java_matrix_wrapper
    turned = matrix.transpose()._java_matrix_wrapper
    tasks = max(1, n_blocks // BLOCKS_PER_TASK)
    product = turned.call("multiply", java._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Project every usable vector on the strongest directions, each with variance one.

    Returns per vector and component: ``id``, ``component`` (from 1, the largest
    variance first), ``n`` (vectors), ``deviation`` (n squared times the squared
    distance from the mean, exact), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (largest difference between the covariance of all results and the identity).
    """
    spark = df.sparkSession
    id_type = df.schema[id_col].dataType
    blocks = stored(_blocks(usable_vectors(df, id_col, vector_col)))
    total = blocks.select(F.size("ids").alias("n"), F.posexplode("sums").alias("i", "s")).groupBy("i")
    total = total.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("i").collect()
    schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("component", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.DecimalType(38, 0)),
            T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )
    if not total:
        return spark.createDataFrame([], schema)
    n, size = total[0]["n"], len(total)
    sums = np.array([r["s"] - SHIFT * n for r in total], dtype=object)
    middle = np.array([round(int(s) / n) for s in sums], dtype=np.int64)
    rest = sums - n * middle  # the sums of the rows less ``middle``

    numbered = blocks.rdd.zipWithIndex()

    def cells(item):
        row, i = item
        x = (_numbers(row["values"], len(row["ids"]), size) - middle).astype(float)
        x = np.vstack([x, np.zeros((BLOCK_ROWS - len(x), size))])
        for j in range(0, size, BLOCK_COLUMNS):
            part = x[:, j : j + BLOCK_COLUMNS]
            yield (i, j // BLOCK_COLUMNS), DenseMatrix(*part.shape, part.ravel(order="F"))

    n_blocks = blocks.count()
    width = min(size, BLOCK_COLUMNS)
    matrix = BlockMatrix(numbered.flatMap(cells), BLOCK_ROWS, width, n_blocks * BLOCK_ROWS, size)
    scatter = _transpose_product(matrix, n_blocks)
    exact = n * np.vectorize(int, otypes=[object])(scatter) - np.outer(rest, rest)
    covariance = (exact / n**2).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(variances)[::-1][:components]
    order = order[variances[order] > 1e-12 * variances.max()]
    if not len(order):
        return spark.createDataFrame([], schema)
    scale = directions[:, order] / np.sqrt(variances[order])
    mean = (rest / n).astype(float) @ scale
    explained = variances[order] / np.trace(covariance)

    parts = [((j // width, 0), DenseMatrix(*scale[j : j + width].shape, scale[j : j + width].ravel(order="F")))
             for j in range(0, size, width)]
    weights = BlockMatrix(spark.sparkContext.parallelize(parts, 1), width, len(order), size, len(order))
    projected = matrix.multiply(weights).blocks.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes())))
    projected = spark.createDataFrame(projected, "block long, results binary")
    keyed = spark.createDataFrame(
        numbered.map(lambda item: (item[1], item[0]["ids"], item[0]["values"])),
        T.StructType([T.StructField("block", T.LongType()), blocks.schema["ids"], blocks.schema["values"]]),
    )
    results = stored(keyed.join(projected, "block").select("ids", "values", "results"))

    def whitened(ids, results) -> np.ndarray:
        return np.frombuffer(results.as_py()).reshape(-1, len(order))[: len(ids)] - mean

    def products(batches):
        sums, squares = np.zeros(len(order)), np.zeros((len(order), len(order)))
        for batch in batches:
            for ids, found in zip(batch.column(0), batch.column(1)):
                y = whitened(ids, found)
                sums += y.sum(axis=0)
                squares += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([[*sums, *squares.ravel()]])], ["sums"])

    sums = results.select("ids", "results").mapInArrow(products, "sums array<double>")
    sums = sums.select(F.posexplode("sums").alias("i", "s")).groupBy("i").agg(F.sum("s").alias("s")).orderBy("i")
    means = np.array([r["s"] for r in sums.collect()]) / n
    means, squares = means[: len(order)], means[len(order) :].reshape(len(order), -1)
    error = float(np.abs(squares - np.outer(means, means) - np.eye(len(order))).max())
    rest_squares = int((rest * rest).sum())

    def rows(batches):
        for ids, values, found in chain.from_iterable(zip(*batch.columns) for batch in batches):
            x = _numbers(values.as_py(), len(ids), size) - middle
            squares, cross = (x * x).sum(axis=1).tolist(), (x @ rest.astype(np.int64)).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + rest_squares) for a, b in zip(squares, cross)]
            each = np.repeat(np.arange(len(ids)), len(order))
            many = len(each)
            columns = [
                ids.values.take(pa.array(each)),
                pa.array(np.tile(np.arange(1, len(order) + 1, dtype=np.int32), len(ids))),
                pa.array(np.full(many, n)),
                pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(whitened(ids, found).ravel()),
                pa.array(np.tile(explained, len(ids))),
                pa.array(np.full(many, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return results.mapInArrow(rows, schema)
