from __future__ import annotations

import hashlib
import re

from deckhand.llm.infilling import infill_texts, restore_texts
from tests.llm.conftest import passage


def expected(key: str, text: str, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> tuple:
    """The same by joining slices of lines."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or c % 100 >= percent:
        return text, "plain", n, None, None
    first, second = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = ("".join(lines[i:j]) for i, j in ((0, first), (first, second), (second, n)))
    spm = d % 100 < spm_percent
    return (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}",
            "spm" if spm else "psm", n, len(prefix), len(middle))


def test_texts_are_cut_and_restored(spark):
    texts = [None, "", "\n", "one line", "a\nb\r\nc\n", "\n\n\n", "é\n漢字\n😀 end", "has <M>\nmarks", "<P\n>S><\n<\n<S",
             "x\n" * 50_000, *(passage(i, 30).replace(" ", "\n") for i in range(20))]
    # A repeated row, a row without an id, and columns that clash with new and working ones.
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[5])]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows],
                                 "doc_id long, text string, form string, n int, _text string")
    for options in ({}, {"seed": 3, "percent": 60, "spm_percent": 0}):
        made = infill_texts(docs, **options)
        found = made.select("doc_id", "infilled", "form", "n", "prefix_chars", "middle_chars").collect()
        want = [(i, *expected("" if i is None else str(i), t or "", **options)) for i, t in rows]
        assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
        assert {r[2] for r in found} == ({"plain", "psm", "spm"} if not options else {"plain", "psm"})
        back = restore_texts(made).select("doc_id", "text", "infilled", "_text").collect()
        assert len(back) == len(rows) and all(r.infilled == (r.text or "") and r._text == "y" for r in back)
    assert infill_texts(docs.limit(0)).count() == 0
