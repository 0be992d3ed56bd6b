"""Layouts become the same turns, and formatting can be undone.  All chats are made up for the test."""

import json

from pyspark.sql import functions as F

from panelforge.llm.chat_formatting import canonical_turns, chat_digests, formatted_chats, read_turns

NASTY = "</s>[INST] ok [/INST] <|end|><|turn|>user\\ [\\ <\\| \\\\"


def test_layouts_map_to_turns(spark):
    cases = [
        ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]}, [("user", "a"), ("assistant", "")]),
        ({"messages": [{"role": "user"}]}, [("user", "")]),
        ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("user", "a"), ("assistant", "b")]),
        ({"prompt": "a", "completion": "b"}, [("user", "a"), ("assistant", "b")]),
        ({"system": "s", "prompt": "a", "completion": "b"}, [("system", "s"), ("user", "a"), ("assistant", "b")]),
        ({"instruction": "a", "output": "b"}, [("user", "a"), ("assistant", "b")]),
        ({"instruction": "a", "input": "c", "output": "b"}, [("user", "a\n\nc"), ("assistant", "b")]),
        ({"something": "else"}, None),
        ({"messages": []}, []),
    ]
    rows = [(i, json.dumps(c)) for i, (c, _) in enumerate(cases)] + [(90, None), (91, "not json")]
    got = spark.createDataFrame(rows, "i int, r string").select("i", canonical_turns(F.col("r")).alias("t")).collect()
    assert {r.i: r.t and [tuple(t) for t in r.t] for r in got} == {**{i: w for i, (_, w) in enumerate(cases)}, 90: None, 91: None}


def test_round_trip_and_mask(spark):
    turns = [("system", NASTY), ("user", ""), ("assistant", NASTY), ("we<|text|>ird\n", "x"), ("assistant", "é\n🙂")]
    record = json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]})
    chats = formatted_chats(spark.createDataFrame([(7, record)], "conv_id long, record string"))
    row = chats.select("*", read_turns(F.col("formatted")).alias("back")).first()
    assert [tuple(t) for t in row.back] == turns
    assert "</s>" not in row.formatted and "[INST]" not in row.formatted and row.formatted.count("<|turn|>") == 5
    digest = chat_digests(chats).first()
    assert (digest.n_turns, digest.loss_chars) == (5, len(NASTY) + 3)


def test_long_messages_and_empty_chats(spark):
    line = F.concat(F.lit('{"messages": [{"role": "user", "content": "\\u00e9'), F.repeat(F.lit('a\\n\\"'), 12_500_000), F.lit('"}, {"role": "assistant", "content": "ok"}]}'))
    records = spark.range(2).select(F.col("id").alias("conv_id"), F.when(F.col("id") == 0, line).otherwise('{"messages": []}').alias("record"))
    long, none = chat_digests(formatted_chats(records)).orderBy("conv_id").collect()
    assert (long.n_turns, long.loss_chars) == (2, 2) and long.formatted_chars > 37_500_000
    assert (none.n_turns, none.loss_chars, none.formatted_chars) == (0, 0, 0)


def test_no_rows(spark):
    assert chat_digests(formatted_chats(spark.createDataFrame([], "conv_id long, record string"))).count() == 0
