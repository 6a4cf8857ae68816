"""Texts rearranged for fill-in-the-middle training, and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckhand.llm.frames import by_place, read_table, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
MARK = len(PREFIX)

ADDED = "infilled string, form string, n long, prefix_chars long, middle_chars long"

# Orders of the parts: prefix, suffix, middle; or suffix, prefix, middle; or as they were.
PSM, SPM, PLAIN = "psm", "spm", "plain"


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, after its line feed; the last line may have none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def characters(text: bytes | bytearray) -> int:
    """Code points of a UTF-8 text."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def exchange(text: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring blocks ``start:middle`` and ``middle:end`` in place.

    Each block is reversed, then both together, which rotates them past each other.
    """
    for a, b in ((start, middle), (middle, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """Mark prefix, middle and suffix, which ``first`` and ``second`` divide, and reorder them."""
    out = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        out[at:at] = mark
    exchange(out, first + MARK if form == PSM else 0, second + 2 * MARK, len(out))
    return out


def restore(text: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given."""
    if form == PLAIN:
        return text
    out = bytearray(text)
    if form == PSM:
        exchange(out, out.index(SUFFIX), out.index(MIDDLE), len(out))
    else:
        exchange(out, 0, out.index(PREFIX), len(out))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(mark)
        del out[at:at + MARK]
    return bytes(out)


def draws(key: str, seed: int) -> Column:
    """Four numbers below 2 to the 32 for each row, from a hash of its key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))


def infill_texts(docs: DataFrame, key: str = "doc_id", text_col: str = "text", seed: int = 7,
                 percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Cut texts at two line borders and reorder the parts, so that a model learns to fill in the middle.

    Adds ``infilled`` (the new text), ``form`` (``psm``, ``spm`` or ``plain``), ``n`` (lines)
    and ``prefix_chars`` and ``middle_chars`` (code points; null if plain).  Columns of these
    names are replaced.  ``percent`` of the texts are rearranged, ``spm_percent`` of these with
    the suffix first.  Cuts depend on ``key`` and ``seed`` alone, so reruns agree, and rows
    with one key are cut alike; a null key counts as an empty one.

    Texts that hold one of the marks stay plain, since they could not be restored.  Null and
    empty texts give an empty plain one.  Texts of any length are taken whole, one at a time.
    """
    added = StructType.fromDDL(ADDED)
    types = [f.type for f in to_arrow_schema(added)]
    kept = [f for f in docs.schema if f.name.lower() not in added.names]
    columns = [F.col(f"`{f.name}`") for f in kept]

    def infill(text: bytes, draw: list[int]) -> tuple:
        ends = line_ends(text)
        n = len(ends)
        if not n or any(mark in text for mark in MARKS) or draw[2] % 100 >= percent:
            return text, PLAIN, n, None, None
        first, second = (int(ends[k - 1]) if k else 0 for k in sorted(d % (n + 1) for d in draw[:2]))
        form = SPM if draw[3] % 100 < spm_percent else PSM
        return (bytes(rearrange(text, first, second, form)), form, n, characters(text[:first]),
                characters(text[first:second]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(len(kept)).cast(pa.binary())
            rows = [infill(text.as_py() or b"", draw)
                    for text, draw in zip(texts, batch.column(len(kept) + 1).to_pylist(), strict=True)]
            texts, *others = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(texts, pa.binary()).cast(pa.string()),
                 *(pa.array(values, kind) for values, kind in zip(others, types[1:], strict=True))], names=schema.names)

    schema = StructType([*kept, *added])
    return by_place(docs.select(*columns, f"`{text_col}`", draws(key, seed))).mapInArrow(run, schema)


def restore_texts(docs: DataFrame) -> DataFrame:
    """Replace ``infilled`` by the text as it was, read from ``infilled`` and ``form`` alone."""
    names = docs.columns
    at, how = names.index("infilled"), names.index("form")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [restore(text.as_py(), form.as_py()) for text, form in
                     zip(batch.column(at).cast(pa.binary()), batch.column(how), strict=True)]
            columns = batch.columns
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return by_place(docs).mapInArrow(run, docs.schema)


def run_infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged, with digests of the new text and of the restored one."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    made = infill_texts(docs).drop("text").withColumn("output_sha256", F.sha2("infilled", 256))
    return restore_texts(made).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                                      F.sha2("infilled", 256).alias("restored_sha256"))
