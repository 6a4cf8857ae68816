"""Packing of tokenized documents into training sequences with few gaps."""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.llm.frames import durable, in_slices, read_table, slices
from deckhand.llm.tokens import encoding, share_ranks, vocabulary_marks

SEQUENCE_TOKENS = 2048
END_ID = 0

# Pieces that are packed together.  More would fill sequences little better.
BLOCK_ROWS = 8192
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6
# Tasks for each core.  More than one, since some islands take longer than others.
ISLAND_TASKS = 4


def cuts(tokens: int, most: int) -> list[tuple[int, int]]:
    """Start and length of each piece: all of ``most`` tokens, but for a shorter first one."""
    first = (tokens - 1) % most + 1
    return [(0, first), *((start, most) for start in range(first, tokens, most))]


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None, most: int = SEQUENCE_TOKENS,
             read_marks: bool = False, id_type: str = "<u4") -> DataFrame:
    """Pieces of at most ``most`` tokens: ``doc_id, piece, start, length, ids``.

    Each document ends with token 0, so null and empty texts give one piece of length 1.
    ``ids`` holds little-endian unsigned 32-bit numbers, or those of the numpy type ``id_type``:
    with ``<u2`` they take half the room, which is enough for 65,536 tokens.  The vocabulary is read from
    ``tokenizer_dir`` (default: the environment variable ``TOKENIZER_DIR``) once, on the
    driver.  A mark of the vocabulary in a text, such as its end-of-text string, is encoded
    as ordinary text, so that no text can end itself; with ``read_marks`` it gets its own id.
    """
    ranks = share_ranks(docs.sparkSession, tokenizer_dir)
    marks = vocabulary_marks(tokenizer_dir) if read_marks else ()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(ranks.value, marks).encode, allowed_special="all", disallowed_special=())
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), END_ID], id_type)
                rows += [(doc_id, i, start, length, ids[start:start + length].tobytes())
                         for i, (start, length) in enumerate(cuts(len(ids), most))]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids"])

    return in_slices(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


class Packer:
    """A grouping genetic algorithm over the items of one block.

    A solution is a list of bins, each a list of items.  Items are numbers, ``lengths``
    their sizes from the longest to the shortest.
    """

    def __init__(self, lengths: list[int], capacity: int, seed: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.fewest = -(-sum(lengths) // capacity)
        self.rng = random.Random(seed)

    def place(self, bins: list[list[int]], items: list[int]) -> list[list[int]]:
        """Put each item where it leaves the least room, or into a new bin."""
        rooms = sorted((self.capacity - sum(self.lengths[i] for i in b), k) for k, b in enumerate(bins))
        for item in items:
            length = self.lengths[item]
            at = bisect_left(rooms, (length, -1))
            if at < len(rooms):
                room, k = rooms.pop(at)
                bins[k].append(item)
            else:
                room, k = max(self.capacity, length), len(bins)
                bins.append([item])
            if room > length:
                insort(rooms, (room - length, k))
        return bins

    def worth(self, bins: list[list[int]]) -> tuple[int, float]:
        """Few bins first, then uneven ones: full bins beside ones with much room."""
        return -len(bins), sum(sum(self.lengths[i] for i in b) ** 2 for b in bins)

    def cross(self, giver: list[list[int]], taker: list[list[int]]) -> list[list[int]]:
        """Inject well-filled bins of one solution into another.

        Bins that hold an injected item are taken apart, and their other items are placed
        by best fit, the longest first.
        """
        full = [b for b in giver if sum(self.lengths[i] for i in b) >= 0.995 * self.capacity]
        injected = [b for b in full if self.rng.random() < 0.5]
        moved = {i for b in injected for i in b}
        kept = [b for b in taker if moved.isdisjoint(b)]
        displaced = sorted(i for b in taker if not moved.isdisjoint(b) for i in b if i not in moved)
        return self.place([list(b) for b in (*injected, *kept)], displaced)

    def mutate(self, bins: list[list[int]]) -> list[list[int]]:
        """Take the emptiest bins and some others apart and place their items anew."""
        order = sorted(bins, key=lambda b: sum(self.lengths[i] for i in b))
        apart = order[:2] + self.rng.sample(order[2:], min(len(order) - 2, 4)) if len(order) > 2 else order
        ids = set(map(id, apart))
        items = [i for b in apart for i in b]
        self.rng.shuffle(items)
        return self.place([list(b) for b in bins if id(b) not in ids], items)

    def evolve(self, elites: list[list[list[int]]]) -> list[list[int]]:
        """The best solution after some generations; at once if no better one can exist."""
        people = elites or [self.place([], list(range(len(self.lengths))))]
        best = max(people, key=self.worth)
        if len(best) <= self.fewest:
            return best
        while len(people) < POPULATION:
            shaken = sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i] * self.rng.uniform(0.9, 1))
            people.append(self.place([], shaken))
        for _ in range(GENERATIONS):
            people.sort(key=self.worth, reverse=True)
            if len(people[0]) <= self.fewest:
                break
            giver, taker = self.rng.sample(people[:POPULATION], 2)
            people = [*people[:POPULATION - 1], self.mutate(self.cross(giver, taker))]
        return max(people, key=self.worth)


def to_bins(places: list[int]) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(max(places, default=-1) + 1)]
    for item, k in enumerate(places):
        bins[k].append(item)
    return bins


def evolve_islands(blocks: DataFrame, epoch: int, capacity: int, tasks: int) -> DataFrame:
    """One epoch: each island evolves every block on its own, from the elites of all islands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                packer = Packer(row["lengths"], capacity, hash((row["block"], row["island"], epoch)))
                places = np.zeros(len(row["lengths"]), np.int32)
                for k, items in enumerate(packer.evolve([to_bins(e) for e in row["elites"]])):
                    places[items] = k
                row["elites"] = places.tolist()
            kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[c] for row in rows], t) for c, t in zip(("block", "lengths", "elites"), kinds, strict=True)],
                names=["block", "lengths", "elite"])

    islands = blocks.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    return (islands.repartition(tasks, "block", "island").mapInArrow(run, "block long, lengths array<int>, elite array<int>")
            .groupBy("block").agg(F.first("lengths").alias("lengths"), F.collect_list("elite").alias("elites")))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put pieces into as few sequences of ``capacity`` tokens as possible.

    ``pieces`` has ``doc_id, piece, length`` and any other columns.  Adds ``sequence_id``
    and ``offset``, the place in the sequence, from 0 without gaps; columns of these
    names are replaced.  Blocks of pieces are packed on their own by a grouping genetic
    algorithm.  Its islands exchange their best solutions between epochs.  A piece that
    is longer than a sequence gets one of its own.  An empty table stays empty.

    Only lengths pass through the algorithm.  The other columns, tokens for instance, meet
    their places at the end.
    """
    # The rows are written once, so their numbers stay the same whenever they are read.
    rows = durable(pieces.drop("sequence_id", "offset")).select(
        F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row"))
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    tasks = min(blocks * ISLANDS, ISLAND_TASKS * rows.sparkSession.sparkContext.defaultParallelism)
    packed = durable(rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("row.length").cast("int").alias("length"), "id")), asc=False)
        .alias("items")))
    solved = packed.select("block", F.col("items.length").alias("lengths"),
                           F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        solved = evolve_islands(solved, epoch, capacity, tasks)
    # The solution with the fewest sequences; solutions are compared as arrays on a tie.
    best = solved.select("block", F.array_min(F.transform(
        "elites", lambda e: F.struct(F.array_max(e).alias("last"), e.alias("places")))).alias("best"))
    before = Window.partitionBy("sequence_id").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (packed.join(best, "block")
              .select("block", F.inline(F.arrays_zip("items", F.col("best.places").alias("bin"))))
              .select("items.*", (F.col("block") * 2**32 + F.col("bin")).cast("long").alias("sequence_id"))
              .select("id", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset")))
    return rows.join(placed, "id").select("row.*", "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with a checksum of each piece's tokens."""
    pieces = tokenize(read_table(spark, root, "documents"), read_marks=True).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
