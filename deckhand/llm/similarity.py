"""Texts that share most of their word n-grams, joined exactly with signature trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.llm.frames import durable, in_slices, read_table, slices
from deckhand.llm.words import BASE, mix, runs, split_words, word_hashes
from deckhand.operators.membership import bounded_broadcast

SHINGLE_WORDS = 5
# Two texts link when 100 times the shared shingles are at least this times all of theirs.
LEAST_PERCENT = 80

# Rows of packed n-gram hashes that one task sorts at once.
BUCKET_HASHES = 1_000_000
# Of so many classes, those with a probe are counted to find the frequent ones.  A count below
# the least one says too little.
SAMPLE_CLASSES = 200_000
LEAST_SAMPLED = 20
# Shingles of the texts that one task compares; a larger group is compared block by block.
BLOCK_SHINGLES = 4_000_000
LEAF_TEXTS = 8
FANOUT = 4


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    ``A`` to ``Z`` count as lower case.  A text of fewer than five words is one shingle;
    one without a word has none.
    """
    out: list[np.ndarray] = []
    for _, part in runs(texts):
        words = split_words(part)
        hashes = word_hashes(words)
        counts = np.bincount(words.row, minlength=len(part))
        ends = np.cumsum(counts)
        rolled = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
        for i in range(SHINGLE_WORDS):
            rolled = rolled * np.uint64(BASE) + hashes[i:len(rolled) + i]
        rolled = mix(rolled)
        for begin, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
            if end - begin >= SHINGLE_WORDS:
                out.append(distinct(rolled[begin:end - SHINGLE_WORDS + 1]))
            else:
                short = np.full(int(end > begin), end - begin, np.uint64)
                for i in range(begin, end):
                    short = mix(short + hashes[i])
                out.append(short)
    return out


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The same as ``np.unique``, which first fills a hash table and so takes several times as long."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return hashes[new]


def least_shared(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set of this size shares with any set that it links to, at least."""
    return (size * LEAST_PERCENT + 99) // 100


def spare(size: np.ndarray | int) -> np.ndarray | int:
    """Of its most frequent probes, how many a text may leave out; see :func:`candidate_links`."""
    return least_shared(size) // 4


def probes(shingles: np.ndarray) -> np.ndarray:
    """The smallest hashes, enough to share more than ``spare`` of them with every linked set."""
    size = len(shingles)
    return shingles[:size - least_shared(size) + spare(size) + 1]


def with_hash(docs: DataFrame) -> DataFrame:
    """Add ``text_hash``, which tells texts apart that share an id."""
    return docs.withColumn("text_hash", F.xxhash64("text"))


def read_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, size, digest, probes`` of each text.

    Texts with the same shingles form a class, which the digest names.  An id and the hash
    of its text name a text, also if ids repeat or are null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets([text or "" for text in batch.column(1).to_pylist()])
            digests = [int(s.sum(dtype=np.uint64) >> np.uint64(1)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.int64()),
                 pa.array([probes(s).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "text_hash", "size", "digest", "probes"])

    return in_slices(with_hash(docs.select("doc_id", "text"))).mapInArrow(
        run, "doc_id long, text_hash long, size long, digest long, probes binary")


def same_text(left: DataFrame, right: DataFrame) -> Column:
    """Whether rows of two frames have the same ``doc_id``, null or not, and ``text_hash``."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


class Frequent(NamedTuple):
    """Probes that so many classes have that these would overfill a bucket.

    ``hashes`` are sorted.  ``classes`` estimates how many have each, and ``one`` is one of them.
    """

    hashes: np.ndarray
    classes: np.ndarray
    one: np.ndarray

    def holds(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of some hashes are frequent, and the place of each in ``hashes``."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes, at


def frequent_probes(texts: DataFrame, classes: int) -> Frequent:
    """Find frequent probes in a sample of the classes; with few classes, there are none."""
    most = BUCKET_HASHES // 4
    if classes <= most:
        return Frequent(*(np.empty(0, kind) for kind in (np.uint64, np.int64, np.int64)))
    every = max(classes // SAMPLE_CLASSES, 1)
    sampled = texts.where((F.col("size") > 0) & (F.pmod(F.xxhash64("digest", F.lit(2)), F.lit(every)) == 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            packed = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(b"".join(packed), np.int64)),
                 pa.array(np.repeat(batch.column(0).to_numpy(), [len(p) // 8 for p in packed]))], names=["hash", "digest"])

    counted = (sampled.groupBy("digest").agg(F.first("probes").alias("probes"))
               .mapInArrow(run, "hash long, digest long").groupBy("hash")
               .agg((F.count("*") * every).alias("classes"), F.min("digest").alias("one"))
               .where(F.col("classes") >= max(LEAST_SAMPLED * every, most)).toArrow())
    hashes, number, one = (column.to_numpy() for column in counted.columns)
    order = np.argsort(hashes.view(np.uint64))
    return Frequent(hashes.view(np.uint64)[order], number[order], one[order])


def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and their owners from ``digest`` and packed ``probes``; of copies in a batch, one counts."""
    ids, first = np.unique(batch.column(0).to_numpy(), return_index=True)
    packed = batch.column(1).take(pa.array(first)).to_pylist()
    return np.frombuffer(b"".join(packed), np.uint64), np.repeat(ids, [len(p) // 8 for p in packed])


def deal(rows: DataFrame, buckets: int, frequent: Frequent) -> DataFrame:
    """Deal hashes to buckets by value: ``bucket, hashes, owners``, packed, for each batch.

    ``rows`` has ``digest`` and ``probes``.  All classes with a hash meet in its bucket, at
    a few bytes each.  Frequent hashes are left out; they need no meeting.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, owners = unpack(batch)
            rare = ~frequent.holds(hashes)[0]
            hashes, owners = hashes[rare], owners[rare]
            bucket = ((mix(hashes) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            present, first = np.unique(bucket[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(present, pa.int64()), pack(hashes[order], first), pack(owners[order], first)],
                names=["bucket", "hashes", "owners"])

    return rows.select("digest", "probes").mapInArrow(run, "bucket long, hashes binary, owners binary")


def pack(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of consecutive groups of values that begin at ``first``."""
    return pa.array([part.tobytes() for part in np.split(values, first[1:])] if len(first) else [], pa.binary())


def owned(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a bucket and their owners, each pair once, in order."""
    hashes, owners = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                      for name, kind in (("hashes", np.uint64), ("owners", np.int64)))
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def part_of(digests: np.ndarray, parts: int) -> np.ndarray:
    """The group in which what was found of a class comes together again."""
    return digests % parts


def shared_probes(dealt: DataFrame, parts: int) -> DataFrame:
    """``part, owners, hashes, classes``: probes that several classes have, and how many do.

    Packed, with a row for each bucket and part, however many classes there are.
    """
    def run(table: pa.Table) -> pa.Table:
        hashes, owners = owned(table)
        _, counts = np.unique(hashes, return_counts=True)
        often = np.repeat(counts, counts)
        order = np.flatnonzero(often > 1)
        order = order[np.argsort(part_of(owners[order], parts), kind="stable")]
        present, first = np.unique(part_of(owners[order], parts), return_index=True)
        return pa.table([pa.array(present, pa.int64()), *(pack(x[order], first) for x in (owners, hashes, often))],
                        names=["part", "owners", "hashes", "classes"])

    return dealt.groupBy("bucket").applyInArrow(run, "part long, owners binary, hashes binary, classes binary")


def shared_frequent(texts: DataFrame, parts: int, frequent: Frequent) -> DataFrame:
    """The same as :func:`shared_probes` for the frequent ones, whose numbers are known."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, owners = unpack(batch)
            known, at = frequent.holds(hashes)
            order = np.flatnonzero(known)
            order = order[np.argsort(part_of(owners[order], parts), kind="stable")]
            present, first = np.unique(part_of(owners[order], parts), return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(present, pa.int64()), *(pack(x, first) for x in (
                    owners[order], hashes[order], frequent.classes[at[order]]))],
                names=["part", "owners", "hashes", "classes"])

    return texts.select("digest", "probes").mapInArrow(
        run, "part long, owners binary, hashes binary, classes binary")


def frequent_links(rare: DataFrame, frequent: Frequent) -> DataFrame:
    """Pairs ``a, b`` of every class that keeps a frequent probe with one class that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, owners = unpack(batch)
            known, at = frequent.holds(hashes)
            pairs = np.unique(np.column_stack([frequent.one[at[known]], owners[known]]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return rare.mapInArrow(run, "a long, b long")


def rare_probes(shared: DataFrame, classes: DataFrame, parts: int) -> DataFrame:
    """``digest, probes``: the shared probes of each class without the most frequent ones it may spare."""
    def run(found: pa.Table, sizes: pa.Table) -> pa.Table:
        owners, hashes, often = (np.frombuffer(b"".join(found.column(name).to_pylist()), kind) for name, kind in
                                 (("owners", np.int64), ("hashes", np.uint64), ("classes", np.int64)))
        order = np.lexsort((hashes, often, owners))
        owners, hashes = owners[order], hashes[order]
        # Copies of a text in several batches list its frequent probes again.
        new = np.ones(len(owners), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
        owners, hashes = owners[new], hashes[new]
        present, first, counts = np.unique(owners, return_index=True, return_counts=True)
        digests, size = sizes.column("digest").to_numpy(), sizes.column("size").to_numpy()
        by_digest = np.argsort(digests)
        size = size[by_digest][np.searchsorted(digests[by_digest], present)] if len(present) else counts
        left = counts - spare(least_shared(size))
        kept = [hashes[i:i + n].tobytes() for i, n in zip(first, left, strict=True) if n > 0]
        return pa.table({"digest": pa.array(present[left > 0], pa.int64()), "probes": pa.array(kept, pa.binary())})

    sizes = classes.select(F.pmod("digest", F.lit(parts)).cast("long").alias("part"), "digest", "size")
    return shared.groupBy("part").cogroup(sizes.groupBy("part")).applyInArrow(run, "digest long, probes binary")


def candidate_links(texts: DataFrame, classes: DataFrame, buckets: int, frequent: Frequent) -> DataFrame:
    """Pairs ``a, b`` of classes that connect all linked ones, and some that do not link.

    Two sets that link share all but a few of their smallest hashes.  So it is enough to
    compare a part of each set, and even there some of the hashes may be left out.  The
    most frequent ones are, or else a passage that many texts quote would connect them.
    """
    def run(table: pa.Table) -> pa.Table:
        hashes, owners = owned(table)
        _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        pairs = np.column_stack([np.repeat(owners[first], counts), owners])
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    shared = shared_probes(deal(texts, buckets, frequent), buckets)
    if len(frequent.hashes):
        shared = shared.union(shared_frequent(texts, buckets, frequent))
    rare = rare_probes(shared, classes, buckets)
    if not len(frequent.hashes):
        return deal(rare, buckets, frequent).groupBy("bucket").applyInArrow(run, "a long, b long")
    rare = durable(rare)
    return deal(rare, buckets, frequent).groupBy("bucket").applyInArrow(run, "a long, b long").union(
        frequent_links(rare, frequent))


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for each linked id but the roots: the smallest id that it can reach.

    ``links`` has ``a, b``.  In turn, the larger neighbours of every id are linked to its
    smallest neighbour, then the smaller ones, until nothing changes.  No step gathers a
    component.  The root of a large one has very many neighbours, two numbers each; adaptive
    execution splits its rows where they are too many for a task.
    """
    edges = durable(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
                    .distinct())
    before = None
    while True:
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("root"))
        larger = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("root").alias("to"))
        larger = larger.distinct()
        least = larger.groupBy("id").agg(F.min("to").alias("root"))
        smaller = larger.join(least, "id").where("to <> root").select(F.col("to").alias("id"), F.col("root").alias("to"))
        edges = durable(smaller.union(least).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()
        if now == before:
            return edges.withColumnRenamed("to", "root")
        before = now


class SignatureTree:
    """Sets in a tree whose nodes hold the OR of their bitmaps and the range of their sizes.

    A bitmap has a bit for each hash of a set, modulo its length.  Two sets share at most
    as many hashes as their bitmaps share bits, plus what one of them lost to collisions.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        # Like sets stand together: by size class, then by smallest hash.
        sizes = np.array([len(s) for s in sets])
        order = np.lexsort(([s[0] for s in sets], np.floor(np.log(sizes) / np.log(1.25))))
        self.sets, self.members = sets, order
        bits = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(sizes))), 8, 16))
        level = np.zeros((len(sets), bits // 8), np.uint8)
        for row, i in enumerate(order):
            filled = np.zeros(bits, bool)
            filled[sets[i] % np.uint64(bits)] = True
            level[row] = np.packbits(filled)
        level = level.view(np.uint64)
        low = high = sizes[order]
        lost = low - np.bitwise_count(level).sum(axis=1)
        self.own = level, low, lost
        # Levels from the leaves up: bitmaps, least and greatest size, greatest loss.
        self.levels = []
        width = LEAF_TEXTS
        while True:
            first = np.arange(0, len(level), width)
            level = np.bitwise_or.reduceat(level, first, axis=0)
            low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
            lost = np.maximum.reduceat(lost, first)
            self.levels.append((level, low, high, lost))
            if len(level) == 1:
                break
            width = FANOUT
        self.parent = list(range(len(sets)))
        self.whole: dict[tuple[int, int], int] = {}

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def may_link(self, level: int, x: int, y: int) -> bool:
        """Whether sets below two nodes can share enough."""
        bitmaps, low, high, lost = self.levels[level]
        need = least_shared(max(low[x], low[y]))
        return min(high[x], high[y]) >= need and (
            np.bitwise_count(bitmaps[x] & bitmaps[y]).sum() + min(lost[x], lost[y]) >= need)

    def texts(self, leaf: int) -> list[int]:
        return self.members[leaf * LEAF_TEXTS:(leaf + 1) * LEAF_TEXTS].tolist()

    def likely_pairs(self, x: int, y: int) -> list[tuple[int, int]]:
        """Pairs of sets in two leaves, or in one, that may link by their own bitmaps."""
        bitmaps, sizes, lost = self.own
        i, j = (slice(leaf * LEAF_TEXTS, (leaf + 1) * LEAF_TEXTS) for leaf in (x, y))
        shared = np.bitwise_count(bitmaps[i, None] & bitmaps[j]).sum(axis=2) + np.minimum(lost[i, None], lost[j])
        likely = 100 * shared >= LEAST_PERCENT * (sizes[i, None] + sizes[j] - shared)
        a, b = np.nonzero(np.tril(likely, -1) if x == y else likely)
        return list(zip(self.members[i][a].tolist(), self.members[j][b].tolist(), strict=True))

    def compare(self, a: int, b: int) -> None:
        """Unite two sets if they link; nothing is computed if they are connected already."""
        root, other = self.find(a), self.find(b)
        if root == other:
            return
        x, y = self.sets[a], self.sets[b]
        if min(len(x), len(y)) < least_shared(max(len(x), len(y))):
            return
        shared = len(np.intersect1d(x, y, assume_unique=True))
        if 100 * shared >= LEAST_PERCENT * (len(x) + len(y) - shared):
            self.parent[max(root, other)] = min(root, other)

    def connected(self, level: int, x: int, y: int) -> bool:
        """Whether all sets below two nodes are known to be connected."""
        a, b = self.whole.get((level, x)), self.whole.get((level, y))
        return a is not None and b is not None and self.find(a) == self.find(b)

    def join(self, level: int, x: int, y: int) -> None:
        """Compare the sets below two nodes, or below one with each other."""
        if x != y and (self.connected(level, x, y) or not self.may_link(level, x, y)):
            return
        if not level:
            for a, b in self.likely_pairs(x, y):
                self.compare(a, b)
        else:
            last = len(self.levels[level - 1][0])
            left, right = (range(k * FANOUT, min((k + 1) * FANOUT, last)) for k in (x, y))
            if x == y:
                for a in left:
                    self.join(level - 1, a, a)
            for a in left:
                for b in range(left.start, a) if x == y else right:
                    self.join(level - 1, a, b)
        if x == y:
            roots = {self.find(i) for i in self.texts(x)} if not level else {
                self.find(r) if (r := self.whole.get((level - 1, k))) is not None else -1 for k in left}
            if len(roots) == 1 and -1 not in roots:
                self.whole[level, x] = roots.pop()

    def roots(self) -> list[int]:
        self.join(len(self.levels) - 1, 0, 0)
        return [self.find(i) for i in range(len(self.sets))]


def true_links(docs: DataFrame, classes: DataFrame, candidates: DataFrame, repeated: bool) -> DataFrame:
    """Links ``a, b`` that connect all classes that truly link, and no others.

    ``candidates`` has ``id, root`` of connected classes.  One text of each is compared
    within its group.  A group too large for a task is cut into blocks, and each block
    meets every other.  ``repeated`` tells whether rows repeat both id and text.
    """
    members = candidates.union(candidates.select("root", "root").distinct()).join(
        classes, F.col("id") == F.col("digest")).select("first", "digest", "root", "size")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("digest", F.lit(1)), F.col("blocks"))
    members = durable(members.join(blocks, "root").select(
        "first.doc_id", "first.text_hash", "digest", "root", "blocks", own.alias("block")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    texts = with_hash(docs.select("doc_id", "text"))
    found = texts.join(bounded_broadcast(members), same_text(texts, members)).select(
        "digest", "text", "root", "blocks", "block")
    if repeated:
        found = found.dropDuplicates(["digest"])
    grouped = found.select("*", other).select(
        "digest", "text", "root", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))

    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("digest").to_numpy(), return_index=True)
        roots = np.array(SignatureTree(shingle_sets(table.column("text").take(pa.array(first)).to_pylist())).roots())
        linked = roots != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    return grouped.groupBy("root", "left", "right").applyInArrow(run, "a long, b long")


def link_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, first`` of each row of ``docs`` (``doc_id``, ``text``).

    ``first`` is the ``doc_id`` and ``text_hash`` of one text in the row's component: the one
    with the smallest id, null last, then with the smallest hash.  See :func:`link_similar`.
    """
    texts = durable(read_texts(docs))
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    classes = durable(texts.where("size > 0").groupBy("digest").agg(
        F.min(name).alias("first"), F.max("size").alias("size")))
    total, number = classes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    buckets = int(total * (100 - LEAST_PERCENT * 7 // 8) / 100 / BUCKET_HASHES) + 1
    candidates = components(candidate_links(texts, classes, buckets, frequent_probes(texts, number)))
    repeated = not texts.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty()
    linked = components(true_links(docs, classes, candidates, repeated))
    named = (classes.join(linked, F.col("digest") == F.col("id"), "left")
             .select("digest", "first", F.coalesce("root", "digest").alias("root")))
    least = named.groupBy("root").agg(F.min("first").alias("first"))
    named = named.select("digest", "root").join(least, "root").select("digest", "first")
    return texts.join(named, "digest", "left").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("first")).otherwise(name).alias("first"))


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    Documents link when they share ``LEAST_PERCENT`` of their distinct five-word shingles;
    a component is named by its smallest id.  Texts without a word (null and empty ones
    too) link with nothing.  Rows that share an id and differ in text are read apart.
    Rows without an id link like others; a component of such rows alone has a null name.
    """
    return link_texts(docs).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar documents to which each document belongs."""
    return link_similar(read_table(spark, root, "documents").select("doc_id", "text"))
