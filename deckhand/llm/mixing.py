"""Mixing of sources to target weights by balanced sampling."""

from __future__ import annotations

import random
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.llm.frames import durable, read_table
from deckhand.operators.membership import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# Documents that one task balances at once.  Each such block leaves two open at most, and
# so many blocks are balanced together in the next step.
BLOCK_ROWS = 4096
BLOCKS_TOGETHER = 1024
# Copies of a repeated row that one task writes at once.
COPIES_TOGETHER = 1000
# Documents of all lengths that each source holds back for the end.
HELD_ROWS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row per source: ``source, source_size, source_rows, target``.

    Sources in code-point order, null last, have the given weights in turn and divide
    ``share`` times the size of all.  No target is above ``most`` times its source's
    size; what is cut there goes to the others by weight.  The sources, not their rows,
    pass through one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = totals.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(limit / F.col("weight"), "turn")
    # What a unit of weight would get if just the sources before this one were at their
    # limit.  It rises up to the first source that stays below its limit, then falls.
    level = ((F.sum("source_size").over(Window.partitionBy()) * share
              - F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return listed.withColumn("level", level).select(
        "source", "source_size", "source_rows",
        F.least(limit, F.col("weight") * F.max("level").over(Window.partitionBy())).alias("target"))


def fly(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Move chances to 0 or 1 until two at most are open.

    Three open documents at a time move along the direction that changes neither the
    expected number of documents nor their expected size, until one of them is settled.
    The way along it is drawn so that each chance keeps its expectation.
    """
    chances = list(chances)
    open_: list[int] = []
    for i, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[j] for j in open_)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        ahead = back = inf
        for j, step in zip(open_, way, strict=True):
            if step:
                up, down = (1 - chances[j]) / abs(step), chances[j] / abs(step)
                ahead, back = min(ahead, up if step > 0 else down), min(back, down if step > 0 else up)
        move = ahead if rng.random() * (ahead + back) < back else -back
        for j, step in zip(open_, way, strict=True):
            moved = chances[j] + move * step
            chances[j] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_ = [j for j in open_ if 0 < chances[j] < 1]
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Settle the last open documents in the way that comes nearest to their expected size."""
    open_ = [i for i, chance in enumerate(chances) if 0 < chance < 1]
    size, chance = np.array([sizes[i] for i in open_]), np.array([chances[i] for i in open_])
    ways = np.arange(1 << len(open_))[:, None] >> np.arange(len(open_)) & 1
    off = np.abs(ways @ size - size @ chance) + np.abs(ways.sum(1) - chance.sum())
    out = list(chances)
    for i, taken in zip(open_, ways[off.argmin()], strict=True):
        out[i] = float(taken)
    return out


def mix_sources(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often each document goes into the mix, so that sources come near their targets.

    ``sizes`` has ``doc_id, source, size``, a row per document, and ``row_hash, number`` if
    ids repeat or are missing; other columns are ignored.  Returns these keys with
    ``size, source_size, target, copies``.  A source whose target is 1.3
    times its size gives every document once and three tenths of them again.  Which
    ones is drawn by the cube method in blocks, then among what the blocks left open,
    then per source.  Reruns agree; documents of size 0 and null sources take part like
    others; an empty table gives an empty result.
    """
    key = ["doc_id", *(name for name in ("row_hash", "number") if name in sizes.columns)]
    sizes = sizes.select(*key, "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    blocks = F.ceil(F.col("source_rows") / BLOCK_ROWS)
    units = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.floor(ratio))
             .withColumn("block", F.pmod(F.xxhash64(*key, F.lit(seed)), blocks))
             .withColumn("held", F.lit(False)))
    schema = units.schema

    def settle(table: pa.Table, first: bool = False, last: bool = False) -> pa.Table:
        # Long documents first, so that what stays open to the end is short.
        table = table.sort_by([("size", "descending"), *((name, "ascending") for name in key)])
        size, chance = table.column("size").to_pylist(), table.column("chance").to_pylist()
        held, block = table.column("held").to_numpy().copy(), table.column("block")[0].as_py()
        if first and block == 0:
            held[np.linspace(0, len(held) - 1, HELD_ROWS).astype(int)] = True
        rng = random.Random(f"{seed} {table.column('source')[0]} {block}")
        moved = fly(size, [0.0 if h else c for h, c in zip(held, chance, strict=True)], rng)
        chance = [c if h else m for h, c, m in zip(held, chance, moved, strict=True)]
        for name, values in (("chance", land(size, chance) if last else chance), ("held", held)):
            table = table.set_column(table.column_names.index(name), name, pa.array(values))
        return table

    def start(table: pa.Table) -> pa.Table:
        return settle(table, first=True)

    def settle_more(table: pa.Table) -> pa.Table:
        return settle(table)

    def finish(table: pa.Table) -> pa.Table:
        return settle(table, last=True)

    first = durable(units.groupBy("source", "block").applyInArrow(start, schema))
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    second = durable(first.where(is_open).withColumn("block", F.floor(F.col("block") / BLOCKS_TOGETHER))
                     .groupBy("source", "block").applyInArrow(settle_more, schema))
    third = (second.where(is_open).withColumn("block", F.lit(0).cast("long"))
             .groupBy("source").applyInArrow(finish, schema))
    return first.where(~is_open).union(second.where(~is_open)).union(third).select(
        *key, "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, row_hash, number, source, size`` of each document; the size is its number of words, 0 for null.

    ``row_hash`` tells rows apart that share an id, and ``number`` those that are equal in
    all columns; it is 0 for others.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sizes = durable(docs.select("doc_id", row_hash(docs), F.monotonically_increasing_id().alias("number"), "source", words))
    equal = sizes.groupBy("doc_id", "row_hash").count().where("count > 1").select(
        F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"))
    if equal.isEmpty():
        return sizes.withColumn("number", F.lit(0).cast("long"))
    return sizes.join(bounded_broadcast(equal), same_row(), "left").withColumn(
        "number", F.when(F.col("_hash").isNotNull(), F.col("number")).otherwise(0)).drop("_id", "_hash")


def same_row() -> Column:
    """Whether a row is the one that ``_id`` and ``_hash`` name."""
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row_hash") == F.col("_hash"))


def row_hash(docs: DataFrame) -> Column:
    """A hash of all columns."""
    return F.xxhash64(*(f"`{name}`" for name in docs.columns)).alias("row_hash")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    Needs ``doc_id, source, text`` and keeps all columns.  Each row is drawn on its own, also
    if ids repeat or are missing.
    """
    drawn = durable(mix_sources(measured(docs)).groupBy("doc_id", "row_hash").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("equal_rows")).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), "copies", "equal_rows"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", row_hash(docs))
    mixed = (rows.join(drawn.where("equal_rows = 1"), same_row())
             .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*"))
    equal = drawn.where("equal_rows > 1")
    if equal.isEmpty():
        return mixed
    # One of the equal rows stands for all.  Its copies are made in several tasks.
    last = F.floor((F.col("copies") - 1) / COPIES_TOGETHER)
    parts = (rows.join(bounded_broadcast(equal), same_row()).dropDuplicates(["_id", "_hash"])
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), last))).repartition("_hash", "part"))
    left = F.least(F.lit(COPIES_TOGETHER), F.col("copies") - F.col("part") * COPIES_TOGETHER)
    return mixed.union(parts.select("row", F.explode(F.sequence(F.lit(1).cast("long"), left))).select("row.*"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the words that the mix takes of each."""
    mix = mix_sources(measured(read_table(spark, root, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
