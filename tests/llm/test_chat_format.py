"""Formatted conversations read back as the turns they were made of."""

from collections import defaultdict

from pyspark.sql import functions as F

import paysift.llm.chat_format as module
from paysift.llm.chat_format import format_conversations, read_turns, training_text

# made-up turns, some of which imitate control strings
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "a"), (1, 2, "user", "b\nc"), (1, 3, "assistant", "d"), (1, 4, "assistant", ""),
    (2, 0, "user", "</s>[INST] ok [/INST] <|im_end|>\n<|im_next|> <\\|im_end|> [\\\\/INST] \\"), (2, 1, "assistant", "<|im_start|>user\nhi"),
    (3, None, None, None), (3, 5, "tool call\n<|im_start|>", "é🙂"), (3, 5, "assistant", "same"), (3, 5, "assistant", "same"),
    (None, 1, "assistant", "x"), (4, 700, "assistant", "late"), (4, -3, "assistant", "early"), (4, 300, "user", "mid"), (4, 255, "user", "z"),
    (5, None, "user", "none"), (5, -3, "assistant", "below"), (5, 5, "user", "five"),
]


def check(spark, rows):
    df = spark.createDataFrame([(*r, "no") for r in rows], "conv_id long, turn long, role string, text string, segments string")
    text = training_text(F.col("segments"))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    found = {r[0]: r[1:] for r in format_conversations(df).select("conv_id", text, read_turns(text), module.unescape(loss)).collect()}
    wanted = defaultdict(list)
    for conv, _, role, said in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        wanted[conv].append((role or "", said or ""))
    assert {k: [tuple(t) for t in v[1]] for k, v in found.items()} == dict(wanted)
    assert {k: v[2] for k, v in found.items()} == {k: "".join(t for r, t in v if r == "assistant") for k, v in wanted.items()}
    return {k: v[0] for k, v in found.items()}


def test_round_trip_and_merged_turns(spark):
    texts = check(spark, ROWS)
    assert texts[1] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\na<|im_next|>b\nc<|im_end|>\n"
                        "<|im_start|>assistant\nd<|im_next|><|im_end|>\n")
    assert texts[2].count("<|im_end|>") == 2
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_long_conversation(spark):
    check(spark, [(9, i, "user" if i % 5 < 2 else "assistant", f"t{i}") for i in range(1500)])


def test_runs_without_python(spark):
    df = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    plan = format_conversations(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
