"""Byte-pair encodings from vocabulary files, with marks that have ids of their own."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

RANKS = "byte_bpe_50k.tiktoken"
DESCRIPTION = "byte_bpe_50k.json"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Marks = tuple[tuple[str, int], ...]


@lru_cache(maxsize=2)
def encoding(ranks: bytes, marks: Marks = ()) -> tiktoken.Encoding:
    """The encoding of a rank file (a token in base 64 and its id on each line), and of marks."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens=dict(marks),
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def share_ranks(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """The rank file for all tasks, read once on the driver.

    The folder is ``tokenizer_dir`` or, without one, the environment variable ``TOKENIZER_DIR``.
    """
    return spark.sparkContext.broadcast((Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANKS).read_bytes())


def vocabulary_marks(tokenizer_dir: str | None = None) -> Marks:
    """The marks that the vocabulary itself defines, such as the end of a text, with their ids."""
    described = json.loads((Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / DESCRIPTION).read_text("utf-8"))
    return tuple((token["content"], token["id"]) for token in described["added_tokens"])
