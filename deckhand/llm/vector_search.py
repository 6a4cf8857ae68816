"""Exact search for the vectors with the greatest inner product, pruned by vector length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.llm.frames import read_table

# The rotation is fitted to so many vectors at most.  It changes how much is pruned, never
# the result.
ROTATION_ROWS = 4096
# Rows that one task compares: a block of all vectors with a block of queries.
BLOCK_ROWS = 16384
BLOCK_QUERIES = 8192
CHUNK = 1024


def finite(vector: Column) -> Column:
    """Whether the vector is there and all its components are numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def to_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, each component times 256, rounded down.

    Shorter vectors are filled up with zeros.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * 256)


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    top = place < k
    return query[top], ids[top], scores[top]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 rotation: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Top ``k`` of one block for each query, as positions of queries, ids and scores.

    Vectors are taken from the longest to the shortest.  A chunk is skipped for a query
    once length times length cannot reach its k-th score, and the search ends when that
    holds for all.  Within a chunk, the first rotated components are multiplied out and
    the rest is bounded by the lengths of the remainders.
    """
    order = np.argsort(-np.einsum("ij,ij->i", vectors, vectors), kind="stable")
    ids, vectors = ids[order], vectors[order]
    size, query_size = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    head = max(1, rotation.shape[1] // 4)
    turned, query_turned = vectors @ rotation, queries @ rotation
    rest = np.linalg.norm(turned[:, head:], axis=1)
    query_rest = np.linalg.norm(query_turned[:, head:], axis=1)
    exact = (size.max(initial=0) * query_size.max(initial=0)) < 2**52
    slack = 1e-6 * (1 + size.max(initial=0) * query_size.max(initial=0))

    floor = np.full(len(queries), -np.inf)
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    for at in range(0, len(ids), CHUNK):
        part = slice(at, at + CHUNK)
        live = np.flatnonzero(query_size * size[at] + slack >= floor)
        if not len(live):
            break
        bound = query_turned[live, :head] @ turned[part, :head].T
        bound += np.outer(query_rest[live], rest[part]) + slack
        near = (bound >= floor[live, None]) & (query_ids[live, None] != ids[None, part])
        q, c = np.nonzero(near)
        if exact and len(q) > near.size // 20:
            scores = (queries[live] @ vectors[part].T)[q, c].astype(np.int64)
        else:
            scores = np.concatenate([np.empty(0, np.int64), *(
                np.einsum("ij,ij->i", queries[live[q[i:i + 65536]]].astype(np.int64),
                          vectors[part][c[i:i + 65536]].astype(np.int64)) for i in range(0, len(q), 65536))])
        q = live[q]
        kept = scores >= floor[q]
        found = best_of(*(np.concatenate(x) for x in zip(
            found, (q[kept], ids[part][c[kept]], scores[kept]), strict=True)), k)
        last = np.flatnonzero(np.arange(len(found[0])) - np.searchsorted(found[0], found[0]) == k - 1)
        floor[found[0][last]] = found[2][last]
    return found


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the greatest inner product.

    Components are scaled by 256 and rounded down, so scores are whole numbers.  Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id.  Rows without an id,
    and vectors that are null or hold a null or non-finite component, take no part.  Of
    rows with one id, the greatest vector counts.  Shorter vectors count as filled up
    with zeros.  A query with fewer than ``k`` others returns them all.
    """
    spark = vectors.sparkSession
    good = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"),
                           is_query.alias("is_query"))
            .where(F.col("id").isNotNull() & finite(F.col("v")))
            .groupBy("id").agg(F.max("v").alias("v"), F.max("is_query").alias("is_query")))
    rows, asked, width = good.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("v"))).first()
    blocks, query_blocks = -(-rows // BLOCK_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    width = max(width or 1, 1)
    sample = good.select("v").orderBy(F.xxhash64("id")).limit(ROTATION_ROWS).toArrow().column("v")
    matrix = to_matrix(sample, width)
    rotation = spark.sparkContext.broadcast(np.linalg.eigh(matrix.T @ matrix)[1][:, ::-1].copy())

    def block(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    pairs = good.select("id", "v", F.lit(False).alias("asks"), block(blocks, 1).alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block")).union(
        good.where("is_query").select("id", "v", F.lit(True).alias("asks"),
                                      F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                      block(query_blocks, 2).alias("query_block")))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, grid = table.column("id").to_numpy(), to_matrix(table.column("v"), width)
        query_ids = ids[asks]
        q, found, scores = search_block(query_ids, grid[asks], ids[~asks], grid[~asks], rotation.value, k)
        return pa.table({"query_id": query_ids[q], "vec_id": found, "score": scores})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.groupBy("block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all vectors."""
    return top_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
