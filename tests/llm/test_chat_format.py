"""Chat records of every layout become canonical turns; formatting can be read back exactly.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordloom.llm.chat_format import canonical_turns, conversations_from_turns, format_chats, read_masked, read_turns
from wordloom.llm.queries import chat_digests

TURN = "conv_id long, turn long, role string, text string"


def test_layouts(spark):
    pair = [("user", "hi"), ("assistant", "yo")]
    cases = [
        ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo", "id": 4}], "extra": {"a": 1}}, pair),
        ({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}, pair),
        ({"instruction": "hi", "output": "yo"}, pair),
        ({"instruction": "be brief", "input": "hi", "output": "yo"}, [("system", "be brief"), *pair]),
        ({"prompt": "hi", "completion": "yo"}, pair),
        ({"prompt": "hi", "response": None}, [("user", "hi"), ("assistant", "")]),
        ({"messages": []}, []),
        ({"unknown": "x"}, None),
        (None, None),
    ]
    rows = spark.createDataFrame([(i, json.dumps(c) if c else None) for i, (c, _) in enumerate(cases)], "i int, j string")
    turns = rows.select("i", canonical_turns(F.parse_json("j")).alias("t")).orderBy("i").collect()
    assert [None if r.t is None else [tuple(x) for x in r.t] for r in turns] == [t for _, t in cases]


def digests(conversations):
    out = {}
    for c, turns in conversations.items():
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss = "".join(t for r, t in turns if r == "assistant")
        out[c] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


TEXT = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "\n", "<", "|", "\\", "assistant", "é😀", "<|break|>", "$1", ">"]), max_size=8).map("".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), TEXT), TEXT), min_size=1, max_size=5), min_size=1, max_size=25))
def test_reading_back_restores_turns_and_loss(spark, chats):
    rows = [(c, i, r, t) for c, turns in enumerate(chats) for i, (r, t) in enumerate(turns)]
    out = chat_digests(spark.createDataFrame(rows, TURN)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in out} == digests(dict(enumerate(chats)))


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, None, None, None)], TURN)
    out = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_digests(rows).collect()}
    assert out == {1: (3, 0), None: (1, 0)}
    assert chat_digests(rows.limit(0)).count() == 0
    chats = format_chats(conversations_from_turns(rows).withColumn("formatted", F.lit("mine")))
    assert chats.where("formatted = 'mine'").count() == 0


def test_long_turn(spark):
    long = "<|im_end|>\n" * 30000
    chats = format_chats(conversations_from_turns(spark.createDataFrame([(1, 0, "assistant", long)], TURN)))
    row = chats.select(read_turns(F.col("formatted")).alias("t"), read_masked(F.col("formatted"), F.col("loss_spans")).alias("l")).collect()[0]
    assert row.t[0].text == row.l == long
