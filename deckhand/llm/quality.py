"""Quality rules for texts, applied as a cascade that is ordered by rejections per cost."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.llm.frames import add_columns, excerpts, read_table
from deckhand.llm.words import mix, runs, split_words, word_hashes

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"
LEAST_WORDS = 50
# Cost and rejections of each rule are estimated on so many documents at most.  They
# decide the order of the rules, never the verdict.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 20_000


class Measures(NamedTuple):
    """Counts of one text; see :func:`measure`."""

    words: int
    word_chars: int
    symbols: int
    repeated_lines: int
    repeated_words: int


class Rule(NamedTuple):
    """``rejects`` tells whether a text of at least ``LEAST_WORDS`` words is junk."""

    name: str
    rejects: Callable[[str, Measures], bool]


RULES = (
    Rule("many symbols", lambda text, m: 10 * m.symbols > m.words),
    Rule("repeated lines", lambda text, m: 2 * m.repeated_lines > text.count("\n") + 1),
    Rule("words too short or long", lambda text, m: not 2 * m.words <= m.word_chars <= 15 * m.words),
    Rule("exclamation marks", lambda text, m: 10 * text.count("!") > 3 * m.words),
    Rule("mostly capitals", lambda text, m: 10 * sum(map(bytes.isupper, text.encode().split())) > 4 * m.words),
    Rule("few letters", lambda text, m: 2 * sum(map(str.isalpha, text)) < m.word_chars),
)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each text, how many words stand in a three-word window that it holds twice or more."""
    if len(hashes) < 3:
        return np.zeros(rows, np.int64)
    windows = mix(mix(mix(hashes[:-2] + row[:-2].astype(np.uint64)) + hashes[1:-1]) + hashes[2:])
    inside = row[:-2] == row[2:]
    _, which, counts = np.unique(windows[inside], return_inverse=True, return_counts=True)
    again = np.zeros(len(windows), bool)
    again[inside] = counts[which] > 1
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[i:len(again) + i] |= again
    return np.bincount(row[covered], minlength=rows)


def measure(texts: list[str]) -> list[Measures]:
    """Counts of words, their characters, symbols, repeated lines and repeated words.

    Words are what stands between white space (space, tab to carriage return).
    """
    out: list[Measures] = []
    for _, part in runs(texts):
        words = split_words(part, fold_case=False)
        counts = np.bincount(words.row, minlength=len(part)).tolist()
        repeats = repeated_words(word_hashes(words), words.row, len(part)).tolist()
        out += [Measures(n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                         repeated_lines(text), again)
                for text, n, again in zip(part, counts, repeats, strict=True)]
    return out


def fails_basics(m: Measures) -> bool:
    """Too few words, or more than half of them in repeated windows."""
    return m.words < LEAST_WORDS or 2 * m.repeated_words > m.words


def order_rules(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by rejections per second on a sample, the best first."""
    sample = [(text, m) for text, m in zip(texts, measure(texts), strict=True) if not fails_basics(m)]

    def worth(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(rule.rejects(text, m) for text, m in sample)
        return rejected / (time.perf_counter() - began + 1e-9)

    return sorted(rules, key=worth, reverse=True)


def judge_quality(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add counts of each text and whether it is worth keeping.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, ``base_failed``
    (:func:`fails_basics`) and ``kept``; columns of these names are replaced.  A text is
    kept if no rule rejects it; the first rejection ends its checks.  Null and empty
    texts have no words and are not kept.
    """
    # A hash of the text picks the sample, so that no file or source fills it.  The sample only
    # decides which rule is tried first, never the verdict.
    sample = docs.select(F.col(text_col).alias("text")).where("text is not null").where(
        F.xxhash64("text") % 97 == 0).limit(SAMPLE_ROWS).select(excerpts(F.col("text"), SAMPLE_CHARS).alias("text"))
    rules = order_rules([row.text for row in sample.toLocalIterator()])

    def judge(texts: list[str | None]) -> tuple[list, ...]:
        texts = [text or "" for text in texts]
        found = measure(texts)
        failed = [fails_basics(m) for m in found]
        kept = [not bad and not any(rule.rejects(text, m) for rule in rules)
                for text, m, bad in zip(texts, found, failed, strict=True)]
        return (*(list(column) for column in (zip(*found, strict=True) if found else [[]] * 5)), failed, kept)

    return add_columns(docs, text_col, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, base_failed boolean, kept boolean", judge, keep)


def run_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
