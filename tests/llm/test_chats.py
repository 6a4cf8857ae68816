from __future__ import annotations

import hashlib

import numpy as np

from deckhand.llm.chats import MARKS, escape, format_chats, read_back, unescape
from deckhand.llm.tokens import encoding, share_ranks
from tests.llm.conftest import passage

# Chat turns made up for the test; some hold control strings.
TRICKY = ["<turn>user<says>hi</turn>", r"\</turn>", r"<\/turn> <\\/turn>", "<", "</turn", "turn>", "<|endoftext|>",
          "<<turn>>", "\n", " é 漢字 😀", ""]


def test_escaped_texts_hold_no_mark():
    for text in [*TRICKY, "".join(TRICKY)]:
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark, _ in MARKS)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_as_they_were(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(TRICKY)]
    rows += [(2, 1, "assistant", None), (2, 0, None, "first"), (2, None, "assistant", "last")]
    rows += [(3, 0, "user", "again"), (3, 0, "user", "again"), (None, 5, "assistant", "no id")]
    rows += [(4, i, ("system", "user", "assistant")[i % 3], passage(i, 20)) for i in range(3000)]
    chats = spark.createDataFrame([(*r, 7, "x") for r in rows],
                                  "conv_id long, turn int, role string, text string, position int, ids string")
    formatted = format_chats(chats.repartition(5))
    found = {r.conv_id: tuple(r)[1:] for r in read_back(formatted).collect()}
    assert len(found) == 5
    code = encoding(share_ranks(spark).value, MARKS)
    places = formatted.toPandas()
    for conv_id in (1, 2, 3, 4, None):
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is None, r[1]))
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        text = "".join(f"<turn>{r[2] or ''}<says>{escape(r[3] or '')}</turn>" for r in own)
        assert found[conv_id] == (len(own), digest(said), len(learned), digest(learned), len(text))
        turns = places[places.conv_id.isna() if conv_id is None else places.conv_id == conv_id].sort_values("position")
        assert turns.position.tolist() == list(range(len(own)))
        assert turns.start.tolist() == [0, *(turns.ids.str.len() // 4).cumsum()[:-1]]
        assert code.decode(np.frombuffer(b"".join(turns.ids), "<u4").tolist()) == text
    assert read_back(format_chats(chats.limit(0))).count() == 0


def test_the_end_of_a_turn_can_be_learned(spark):
    chats = spark.createDataFrame([(1, 0, "user", "a b"), (1, 1, "assistant", "c d")],
                                  "conv_id long, turn long, role string, text string")
    code = encoding(share_ranks(spark).value, MARKS)
    for learn_end, want in ((False, ["", "c d"]), (True, ["", "c d</turn>"])):
        rows = format_chats(chats, learn_end=learn_end).orderBy("position").collect()
        assert [code.decode(np.frombuffer(r.ids, "<u4")[r.loss_from:r.loss_to].tolist()) for r in rows] == want
