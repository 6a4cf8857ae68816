"""Chats as tokens for training: marked turns, and a mask over what the assistant says."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckhand.llm.frames import in_slices, slices
from deckhand.llm.tokens import Marks, encoding, share_ranks

# A turn reads <turn>role<says>text</turn>.  Ids of the marks follow those of the vocabulary,
# which include 50256 for the end of a text.
TURN, SAYS, END = 50257, 50258, 50259
MARKS: Marks = (("<turn>", TURN), ("<says>", SAYS), ("</turn>", END))
# A mark that occurs in a text gets a backslash after its first character, also if it has some.
CONTROL = re.compile(r"<(\\*(?:turn|says|/turn|\|endoftext\|)>)")
ESCAPED = re.compile(r"<\\(\\*(?:turn|says|/turn|\|endoftext\|)>)")


def escape(text: str) -> str:
    """The text without control strings; :func:`unescape` gives it back."""
    return CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1", text)


def assemble(roles: list[list[int]], texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of turns, one after the other, and where the five segments of each end.

    The segments are mark, role, mark, text and mark.  Sums over their lengths give their
    places, and with them the mask.
    """
    sizes = np.ones((len(texts), 5), np.int64)
    sizes[:, 1], sizes[:, 3] = list(map(len, roles)), list(map(len, texts))
    ends = np.cumsum(sizes).reshape(-1, 5)
    ids = np.empty(sizes.sum(), "<u4")
    for segment, mark in ((0, TURN), (2, SAYS), (4, END)):
        ids[ends[:, segment] - 1] = mark
    for segment, parts in ((1, roles), (3, texts)):
        for end, part in zip(ends[:, segment].tolist(), parts, strict=True):
            ids[end - len(part):end] = part
    return ids, ends


def format_chats(chats: DataFrame, tokenizer_dir: str | None = None, learned_role: str = "assistant",
                 learn_end: bool = False) -> DataFrame:
    """Tokens of every turn, with the place of the turn in its conversation.

    ``chats`` has ``conv_id, turn, role, text``; other columns are ignored.  Returns
    ``conv_id, position`` (of the turn, from 0), ``start`` (tokens of the conversation before
    it), ``ids`` (little-endian unsigned 32-bit numbers) and ``loss_from`` and ``loss_to``, the
    stretch of ``ids`` to learn: what ``learned_role`` says, with ``learn_end`` also the mark
    after it.  For other roles both are 0.  Turns of a conversation stand in one partition, in
    order.

    Null roles and texts count as empty.  Rows without a turn number come last.  Rows that
    share one are ordered by role and tokens, and repeated rows all stay.  Rows without a
    ``conv_id`` form one conversation.  Texts are encoded before the turns are brought together, and a long
    conversation then passes through its task as a stream, so it never has to fit in memory.
    """
    ranks = share_ranks(chats.sparkSession, tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoding(ranks.value, MARKS).encode_ordinary
        for batch in slices(batches):
            roles, texts = ([code(escape(value or "")) for value in batch.column(name).to_pylist()]
                            for name in ("role", "text"))
            ids, ends = assemble(roles, texts)
            learned = np.array([role == learned_role for role in batch.column("role").to_pylist()], bool)
            before = np.append(0, ends[:-1, 4]) if len(ends) else np.empty(0, np.int64)
            loss = [np.where(learned, ends[:, segment] - before, 0) for segment in (2, 4 if learn_end else 3)]
            offsets = pa.array(np.append(before, len(ids)) * 4, pa.int32())
            tokens = pa.Array.from_buffers(pa.binary(), len(before), [None, offsets.buffers()[1], pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), batch.column("role"), tokens,
                 *(pa.array(x, pa.int32()) for x in loss)],
                names=["conv_id", "turn", "role", "ids", "loss_from", "loss_to"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position, start = object(), 0, 0
        for batch in batches:
            places = []
            for conv_id, size in zip(batch.column("conv_id").to_pylist(),
                                     batch.column("size").to_pylist(), strict=True):
                if conv_id != conversation:
                    conversation, position, start = conv_id, 0, 0
                places.append((position, start))
                position, start = position + 1, start + size
            columns = zip(*places, strict=True) if places else [(), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, pa.int64()) for c in columns),
                 *(batch.column(name) for name in ("ids", "loss_from", "loss_to"))],
                names=["conv_id", "position", "start", "ids", "loss_from", "loss_to"])

    kinds = dict(chats.dtypes)
    encoded = in_slices(chats.select("conv_id", "turn", "role", "text")).mapInArrow(
        encode, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, ids binary, loss_from int, loss_to int")
    ordered = encoded.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "ids")
    return ordered.select("conv_id", (F.octet_length("ids") / 4).cast("long").alias("size"), "ids",
                          "loss_from", "loss_to").mapInArrow(
        place, f"conv_id {kinds['conv_id']}, position long, start long, ids binary, loss_from int, loss_to int")


class Reading:
    """What the formatted turns of one conversation say, read one after the other."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.said, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, learned: str) -> None:
        role, text = formatted.removeprefix("<turn>").removesuffix("</turn>").split("<says>")
        self.turns += 1
        self.chars += len(formatted)
        self.said.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        learned = unescape(learned)
        self.loss_chars += len(learned)
        self.learned.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


def read_back(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each conversation as its tokens state it, to prove that formatting lost nothing.

    Takes what :func:`format_chats` returns.  ``turns_sha256`` covers role and text of every
    turn, each with a line feed; ``loss_sha256`` and ``loss_chars`` what the mask selects.
    ``formatted_chars`` counts the code points of the formatted text, marks included.
    """
    ranks = share_ranks(formatted.sparkSession, tokenizer_dir)
    kinds = dict(formatted.dtypes)
    fields = (f"conv_id {kinds['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def to_batch(rows: list[tuple], like: pa.DataType) -> pa.RecordBatch:
        types = (like, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          names=[f.split()[0] for f in fields.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(ranks.value, MARKS).decode
        open_, kind = None, None
        for batch in batches:
            done, kind = [], batch.column("conv_id").type
            for conv_id, ids, low, high in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "ids", "loss_from", "loss_to")), strict=True):
                if open_ is None or conv_id != open_.conv_id:
                    done += [open_.row()] if open_ else []
                    open_ = Reading(conv_id)
                tokens = np.frombuffer(ids, "<u4").tolist()
                open_.add(decode(tokens), decode(tokens[low:high]))
            if done:
                yield to_batch(done, kind)
        if open_:
            yield to_batch([open_.row()], kind)

    return formatted.mapInArrow(run, fields)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Format conversations and read them back; see :func:`format_chats` and :func:`read_back`."""
    return read_back(format_chats(chats))
