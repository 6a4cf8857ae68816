"""Whitening of embeddings: projection on their leading components, each with variance 1."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from deckhand.llm.frames import by_place, read_table
from deckhand.llm.spectrum import leading_eigenvectors
from deckhand.llm.vector_search import finite


class Moments(NamedTuple):
    """Number, mean and covariance (divisor ``n``) of vectors.

    The mean is ``near + rest``, where ``near`` has few digits: what is left of a vector after
    subtracting it is exact, so large means cost no precision.
    """

    n: int
    near: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray


class Whitening(NamedTuple):
    """``components`` are unit eigenvectors of the covariance, as columns, by falling eigenvalue."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def to_grid(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), width)


def usable(vector: Column, width: int) -> Column:
    return F.coalesce(finite(vector) & (F.size(vector) == width), F.lit(False))


def usual_width(df: DataFrame, vector_col: str) -> int:
    """The most frequent length of the finite vectors, the greater one on a tie; 0 without any."""
    vector = F.col(vector_col)
    found = (df.where(finite(vector) & (F.size(vector) > 0)).groupBy(F.size(vector).alias("width")).count()
             .orderBy(F.desc("count"), F.desc("width")).first())
    return found["width"] if found else 0


def totals(df: DataFrame, vector_col: str, near: np.ndarray, squares: bool) -> np.ndarray:
    """Sums over all vectors less ``near``, with a leading 1 each: of entries, or of products of each two.

    Each task adds up its own rows, and Spark adds up the tasks entry by entry, so the
    driver gets one small matrix however many tasks there are.
    """
    width = len(near) + 1
    shape = (width, width) if squares else (width,)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            grid = np.column_stack([np.ones(batch.num_rows), to_grid(batch.column(0), width - 1) - near])
            total += grid.T @ grid if squares else grid.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

    rows = (df.where(usable(F.col(vector_col), width - 1)).select(vector_col).mapInArrow(run, "at long, total double")
            .groupBy("at").agg(F.sum("total").alias("total")).toArrow())
    out = np.zeros(shape)
    out.ravel()[rows.column("at").to_numpy()] = rows.column("total").to_numpy()
    return out


def measure(df: DataFrame, vector_col: str, width: int) -> Moments:
    """Moments of the finite vectors of a length, centred before they are multiplied."""
    n, *sums = totals(df, vector_col, np.zeros(width), squares=False)
    near = (np.array(sums) / max(n, 1)).astype(np.float32).astype(float)
    products = totals(df, vector_col, near, squares=True) / max(n, 1)
    rest = products[0, 1:]
    return Moments(int(n), near, rest, products[1:, 1:] - np.outer(rest, rest))


def fit_whitening(df: DataFrame, vector_col: str = "embedding", most: int = 32) -> Whitening:
    """Learn from all vectors of a table, for up to ``most`` components.

    Vectors that are null, hold a null or non-finite entry, or have another length than most
    take no part.  Components without variance are left out, so there may be fewer, and
    none in an empty table.
    """
    width = usual_width(df, vector_col)
    moments = measure(df, vector_col, width)
    values, vectors = leading_eigenvectors(moments.covariance, most)
    trace = float(np.trace(moments.covariance))
    real = values > trace * width * 1e-14
    return Whitening(moments, values[real], vectors[:, real], values[real] / (trace or 1.0))


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add ``whitened``: each vector less the mean, on the components, over their deviations.

    A column of this name is replaced.  Rows whose vectors the model cannot use are left out.
    """
    df = df.drop("whitened")
    width = len(model.moments.near)
    shared = df.sparkSession.sparkContext.broadcast(
        (model.moments.near, model.moments.rest, model.components / np.sqrt(model.eigenvalues)))
    names = [*df.columns, "whitened"]
    at = names.index(vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, rest, onto = shared.value
        for batch in batches:
            made = (to_grid(batch.column(at), width) - near - rest) @ onto
            ends = pa.array(np.arange(len(made) + 1) * onto.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(made.ravel()))],
                                             names=names)

    return by_place(df.where(usable(F.col(vector_col), width))).mapInArrow(
        run, StructType([*df.schema, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference."""
    covariance = measure(whitened, "whitened", components).covariance
    return float(np.abs(covariance - np.eye(components)).max(initial=0))


def exact_sums(df: DataFrame, vector_col: str) -> list[int]:
    """The sum of each entry over vectors of whole numbers and equal length."""
    entries = df.select(F.posexplode(vector_col).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"))
    return [row.total for row in entries.orderBy("at").collect()]


def squared_distance(vector: Column, n: int, sums: list[int]) -> Column:
    """The exact sum of ``(n * x - sum)²`` over whole entries; null if no long can hold it."""
    apart = F.zip_with(vector, F.array(*map(F.lit, sums)).cast("array<long>"),
                       lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n)), total))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda found, x: F.try_add(found, F.try_multiply(x, x)))


def whiten_scaled(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  most: int = 32) -> DataFrame:
    """Whitened components of embeddings that are first turned into whole numbers.

    An entry ``c`` becomes ``floor(64 * c) + 1000000``.  Returns a row for each vector and
    component: its id, ``component`` (from 1), ``n`` (vectors), ``deviation`` (exact squared
    distance from the mean, times the square of ``n``), ``whitened``, ``explained`` (share of
    the variance) and ``identity_error``.  Repeated rows all count and stay.  Vectors with an
    entry that no long can hold are left out, like those that :func:`fit_whitening` leaves out.
    """
    vector = F.col(vector_col)
    width = usual_width(vectors, vector_col)
    scaled = vectors.where(usable(vector, width)).select(id_col, F.transform(
        vector, lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000))).alias("x"))
    model = fit_whitening(scaled, "x", most)
    n = model.moments.n
    found = whiten(scaled, model, "x")
    error = identity_error(found, len(model.eigenvalues))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    # The distance is computed before the components become rows, so once for each vector.
    return (found.withColumn("deviation", squared_distance(F.col("x"), n, exact_sums(scaled, "x")))
            .select(id_col, "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def run_whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whiten_scaled(read_table(spark, root, "embeddings"))
