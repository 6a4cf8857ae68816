"""A reproducible shuffle of all rows into shards, with a place for each row that can be computed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.llm.frames import read_table

# Rows are numbered within so many hash buckets; their counts, one row each, are broadcast.
BUCKETS = 4096
ROUNDS = 6
# Beyond 4,096 rows, the chance that a row needs more steps is below 1e-100; with fewer
# rows, no walk is longer.
MOST_STEPS = 64


def whole(x: Column, by: Column) -> Column:
    """Integer division of values that are not negative, for quotients below 2 to the 53."""
    return ((x - x % by) / by).cast("long")


def permuted(number: Column, total: Column, seed: int = 0) -> Column:
    """Where a Feistel network puts row ``number`` of ``total``: another number below ``total``.

    The network permutes a grid of ``a`` by ``b`` cells with fewer than ``a`` cells too
    many.  A row that lands on one of these walks on until it reaches a valid cell.
    """
    a = F.greatest(F.ceil(F.sqrt(total.cast("double"))), F.lit(1))
    b = whole(total + a - 1, a)

    def once(x: Column) -> Column:
        left, right = whole(x, b), x % b
        for i in range(ROUNDS):
            if i % 2:
                right = (right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i)), b)) % b
            else:
                left = (left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), a)) % a
        return left * b + right

    first = once(number)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), first,
                         lambda at, _: F.when(at < total, at).otherwise(once(at)))
    return F.when(first < total, first).otherwise(walked)


def number_rows(df: DataFrame, key: str, *ties: str) -> DataFrame:
    """Add ``row_number`` from 0 without gaps, and ``total``, the count of all rows.

    The number depends on the rows alone, not on how they are partitioned.  Rows are
    ordered by a hash bucket of ``key`` and ``ties``, then by these, so no task sorts more
    than a bucket.  A key that many rows share is spread over buckets by its ties.
    """
    bucket = F.pmod(F.xxhash64(key, *ties), F.lit(BUCKETS)).cast("int")
    counts = df.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
                          F.sum("_n").over(Window.partitionBy()).alias("total"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key, *ties))
    return (df.drop("row_number", "total").withColumn("_bucket", bucket).withColumn("_within", within)
            .join(F.broadcast(bases), "_bucket")
            .withColumn("row_number", F.col("_base") + F.col("_within") - 1)
            .drop("_bucket", "_within", "_base"))


def shard_rows(df: DataFrame, key: str, *ties: str, shards: int = 8, seed: int = 0) -> DataFrame:
    """Shuffle the rows and deal them to ``shards``, so that counts differ by one at most.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard, from 0 without
    gaps; columns of these names are replaced.  Reruns agree.  Rows with a null key are
    dealt like others; rows equal in key and ``ties`` may swap places; an empty table
    stays empty.
    """
    order = {f"by{i}": F.col(f"`{name}`") for i, name in enumerate((key, *ties))}
    rows = df.drop("shard", "slot")
    at = permuted(F.col("row_number"), F.col("total"), seed)
    return (number_rows(rows.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in order.items())), *order)
            .select("row", at.alias("at"))
            .select("row.*", (F.col("at") % shards).cast("int").alias("shard"),
                    whole(F.col("at"), F.lit(shards)).alias("slot")))


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards, with the size and checksum of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
