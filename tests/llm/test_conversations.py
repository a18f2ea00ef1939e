"""Repairs that can be read off small conversations; all turns are made up for the tests."""

import hashlib

from tidelake.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost int"


def repaired(spark, turns):
    rows = [(1, i, role, text, 0) for i, (role, text) in enumerate(turns)]
    (row,) = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    return row


def test_cheapest_edits(spark):
    cases = {
        "KK": [("user", "Hi."), ("assistant", "Hello.")],
        "KKIKKK": [("user", "Hi."), ("assistant", "Hello."), ("assistant", "More."), ("user", "Why?"), ("assistant", "So.")],
        "KI": [("user", "Hi.")],
        "D": [("system", " ")],
        "DKK": [("assistant", ""), ("user", "Hi."), ("assistant", "Hello.")],
        "KKD": [("user", "Hi."), ("assistant", "Hello."), ("user", "Hi.")],
        "KR": [("user", "Hi."), ("user", "Hello.")],
    }
    costs = {"KK": 0, "KKIKKK": 2, "KI": 2, "D": 3, "DKK": 3, "KKD": 3, "KR": 2}
    for audit, turns in cases.items():
        found = repaired(spark, turns)
        assert (found["audit"], found["cost"]) == (audit, costs[audit]), turns


def test_long_conversation_with_late_decision(spark):
    # the assistant speaks first in all of them, so the roles of every turn hang on the end
    turns = [(("assistant", "user")[i % 2], f"Line {i}.") for i in range(5000)]
    found = repaired(spark, turns)
    assert (found["cost"], found["audit"]) == (4, "I" + "K" * 5000 + "I")
    lines = ["user:", *(f"{r}:{t}" for r, t in turns), "assistant:"]
    assert found["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_missing_values_and_empty_tables(spark):
    rows = [(None, None, None, None, 1), (1, None, "user", "Hi.", 1), (1, 4, "assistant", "Yes.", 1), (1, 7, "assistant", "No", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    assert (found[None]["blank"], found[None]["audit"], found[None]["gaps"]) == (1, "D", 0)
    assert (found[1]["gaps"], found[1]["truncated"], found[1]["illegal"], found[1]["audit"]) == (2, 1, 1, "KKD")
    assert repair_conversations(turns.limit(0)).collect() == []
