"""Words of many texts as arrays: where each begins and ends, and a 64-bit hash of each."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Texts are worked on in runs of about this many characters, which bounds the arrays;
# a longer text is a run of its own.
RUN_CHARS = 1 << 18

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """``codes[start:end]`` are the characters of each word; ``row`` is its text's index."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def runs(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``RUN_CHARS`` characters, with the index of the first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > RUN_CHARS:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


@lru_cache(maxsize=2)
def code_points(test: Callable[[str], bool]) -> np.ndarray:
    """For each code point: what ``test`` says of it."""
    return np.fromiter(map(test, map(chr, range(0x110000))), bool, 0x110000)


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[0::2], edges[1::2]


def split_words(texts: list[str], test: Callable[[str], bool] | None = None, fold_case: bool = True) -> Words:
    """Words between white space (space, tab to carriage return), or runs of certain characters.

    ``test`` picks the characters, for instance ``str.isalpha``.  With ``fold_case``,
    ``A`` to ``Z`` become lower case.  Words between white space are held as UTF-8 bytes,
    others as code points.
    """
    if test:
        joined = np.frombuffer("\n".join(texts).encode("utf-32-le", "replace"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        inside = code_points(test)[joined]
    else:
        parts = [text.encode("utf-8", "replace") for text in texts]
        joined = np.frombuffer(b"\n".join(parts), np.uint8)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        inside = (joined != 32) & ((joined < 9) | (joined > 13))
    start, end = spans(inside)
    codes = joined + ((joined >= 65) & (joined <= 90)) * joined.dtype.type(32) if fold_case else joined
    ends = np.cumsum(sizes + 1)
    return Words(codes, start, end, np.searchsorted(ends, start, side="right"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2 to the 64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` derives the hash of any span of ``codes``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(len(codes) + 1)[0][:len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span; equal spans have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(prefix_sums(words.codes), words.start, words.end)


class Vocabulary(NamedTuple):
    """Distinct words, each with a space before and after it.

    Word ``i`` is ``codes[begin[i]:begin[i] + size[i]]``.  ``which`` and ``row`` give the
    distinct word and the text of each occurrence, in order.
    """

    codes: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    which: np.ndarray
    row: np.ndarray


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``start[i]`` to ``start[i] + size[i] - 1`` of every ``i``, one after the other."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(size.sum())


def vocabulary(texts: list[str], test: Callable[[str], bool]) -> Vocabulary:
    """The distinct words of some texts, in lower case; ``test`` picks their characters."""
    words = split_words([text.lower() for text in texts], test)
    _, first, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    length = (words.end - words.start)[first]
    size = length + 2
    begin = np.cumsum(size) - size
    codes = np.full(size.sum(), 32, np.uint32)
    codes[ranges(begin + 1, length)] = words.codes[ranges(words.start[first], length)]
    return Vocabulary(codes, begin, size, which, words.row)
