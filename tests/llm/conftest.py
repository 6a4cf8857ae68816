from __future__ import annotations

import pytest

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll lagoon maple north ocean prairie".split()


def passage(seed: int, words: int) -> str:
    """Made-up text that depends on ``seed``."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % 16]}{(seed * 31 + i) % 97}" for i in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, repeats, ties, a long text, and columns that clash with results."""
    rows = [(1, passage(1, 200), "en", "a"), (2, passage(1, 200), "en", "a"),
            (3, passage(1, 195) + " one more end", "en", None), (4, passage(4, 60), "de", "b"), (5, None, "en", "b"),
            (6, "", None, None), (7, "two words", "en", "a"), (8, "TWO  words", "de", "a"), (9, "### 123", None, "b"),
            (10, passage(9, 30_000), "en", "b"), (11, "\n\t ", "en", "a"), (None, passage(11, 50), "de", "b")]
    rows.append(rows[3])
    return spark.createDataFrame([(*r, len(r[1] or ""), 0.5, "x", 3) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "score double, spans string, shard int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
