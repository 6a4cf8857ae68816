"""The stages of the corpus pipeline on made-up documents, odd ones and none."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from deckhand.llm.tokens import encoding, share_ranks
from tests.llm.conftest import passage


def test_stages_keep_their_promises(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs, kept = spark.read.parquet(f"{tmp_path}/{name}/documents.parquet"), []
        for stage, run in corpus_pipeline.STAGES:
            run(spark, docs, "").write.parquet(f"{tmp_path}/{name}/{stage}")
            docs = spark.read.parquet(f"{tmp_path}/{name}/{stage}")
            kept.append(sorted({r.doc_id or 0 for r in docs.select("doc_id").collect()}))
        if name == "odd":
            assert kept[0] == [0, 1, 2, 3, 4, 7, 8, 10] and kept[1] == [0, 1, 4, 7, 10]
            assert kept[3] == kept[4]
            code = encoding(share_ranks(spark).value)
            sequences = docs.toPandas().sort_values("offset").groupby("sequence_id").ids.apply(b"".join)
            texts = "".join(code.decode(np.frombuffer(ids, "<u2").tolist()) for ids in sequences)
            assert passage(4, 60) in texts and max(map(len, sequences)) <= 2 * 2048


def test_copies_are_removed_by_row(spark):
    a, b, c, d = (passage(i, 100) for i in range(1, 5))
    rows = [(1, a), (2, a + " end"), (2, b), (2, c), (2, c), (None, b + " end"), (None, d), (None, d), (None, d + " end")]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in corpus_pipeline.without_copies(spark, docs, "").collect()]
    assert len(kept) == 4 and set(kept) == {(1, a), (2, b), (2, c), (None, d)}
