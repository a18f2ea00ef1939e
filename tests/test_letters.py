"""Unreadable and old records against Python's own JSON decoder, on landed topics and on made-up bytes."""

import json
import re
from collections import Counter
from datetime import datetime

import pytest

from tidelake.jobs import letters as jobs
from tidelake.plans import letters

NAMES = (letters.TRADES, letters.CHANGES, letters.CONNECT)
SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp_ntz"


def strict(value, source):
    def refuse(x):
        raise ValueError(x)

    try:
        found = json.loads(value.decode(), parse_constant=refuse)
    except ValueError:
        return "not_json"
    if type(found) is not dict:
        return "not_object"
    if source == letters.CONNECT:
        return None if type(found.get("payload")) is dict else "bad_shape"
    if source == letters.CHANGES:
        change = found["payload"] if {"schema", "payload"} <= found.keys() else found
        right = type(change) is dict and type(change.get("source")) is dict and type(change.get("op")) is str
        return None if right else "bad_shape"
    return None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equal_to_a_strict_decoder(spark, data_root, name):
    expected = set()
    for source in NAMES:
        for r in spark.read.parquet(f"{data_root}/{name}/{source}.parquet").collect():
            reason = r["value"] is not None and strict(bytes(r["value"]), source)
            if reason:
                expected.add((source, r["topic"], r["partition"], r["offset"], reason, r["key"] and bytes(r["key"]), bytes(r["value"])))
    found = jobs.dead_letters(spark, f"{data_root}/{name}").drop("timestamp").collect()
    assert Counter((*r[:5], r["key"] and bytes(r["key"]), bytes(r["value"])) for r in found) == Counter(expected) and found


def test_made_up_bytes(spark):
    change = b'{"source": {}, "op": "c"}'
    values = [
        b"", b" ", b"{}", b" {} \n", b"{}}", b"{} {}", b'{},"x"]', b"[]", b"1", b"null", b'{"a": NaN}', b'{"a": 01}', b'{"a": 1, "a": 2}', b"{'a': 1}",
        b'{"a": "\xff"}', b'{"a": "\xed\xa0\x80"}', b'\xef\xbb\xbf{}', b'{"a": "\t"}', b'{"a": 1e999}', b'{"a": ' + b"9" * 2000 + b"}",
        b'{"payload": {}}', b'{"payload": []}', b'{"schema": null, "payload": ' + change + b"}", b'{"schema": 1, "payload": 1}', change, b'{"source": 1, "op": "c"}',
        b'{"Payload": {}}', b'{"a": "\\ud800"}', b"{\x00}", b'{"a": 1,}', b'{"a": "\\x"}', b"[" * 3000 + b"]" * 3000,
    ]
    rows = spark.createDataFrame([(None, v, "t", 0, i, datetime(2026, 3, 2)) for i, v in enumerate(values)] * 2, SCHEMA)
    found = {(r["source"], r["offset"]): r["reason"] for r in letters.dead_letters(**dict.fromkeys(NAMES, rows)).collect()}
    for source in NAMES:
        for i, value in enumerate(values[:-1]):
            assert found.get((source, i)) == strict(value, source), (source, value)
        assert found[source, len(values) - 1] in ("not_json", "not_object")  # nested deeper than decoders go


OLD = re.compile(r'\{"c":(N), "p":(N), "s":"(.*)", "t":(-?[0-9]+), "v":(N)\}'.replace("N", r"-?[0-9]+(?:\.[0-9]+)?"), re.S)


def old(value):
    try:
        found = OLD.fullmatch(bytes(value or b"").decode())
    except UnicodeDecodeError:
        return None
    if not found or not -(2**63) <= int(found[4]) < 2**63:
        return None
    return float(found[1]), float(found[2]), found[3], int(found[4]), float(found[5])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_old_trades(spark, data_root, name):
    records = spark.read.parquet(f"{data_root}/{name}/topic_records.parquet").where("topic = 'mkt.trades.legacy'").collect()
    expected = {(r["partition"], r["offset"]): old(r["value"]) for r in records}
    found = {(r["partition"], r["offset"]): (r["c"], r["p"], r["s"], r["t"], r["v"]) for r in jobs.migrate_legacy_topic(spark, f"{data_root}/{name}").collect()}
    assert found == {k: v for k, v in expected.items() if v} and found


def test_old_symbols_with_quotes_are_published_as_json(spark):
    # made-up records of the old writer
    texts = ['{"c":0, "p":1.5, "s":"A"B\\", "t":-3, "v":2}', '{"c":0, "p":1, "s":"x\ny", "t":3, "v":2}', '{"c":0,"p":1, "s":"A", "t":3, "v":2}', '{"c":0, "p":1, "s":"A", "t":9223372036854775808, "v":2}', "x\n"]
    rows = [(b"feed", t.encode(), "mkt.trades.legacy", 0, i, datetime(2026, 3, 2)) for i, t in enumerate(texts)] + [(b"feed", None, "mkt.trades.legacy", 0, 9, datetime(2026, 3, 2))]
    trades = letters.old_trades(spark.createDataFrame(rows * 2, SCHEMA))
    assert trades.count() == 6
    found = {r["offset"]: (bytes(r["key"]).decode(), json.loads(bytes(r["value"]))) for r in letters.migrated_records(trades, "new").collect()}
    assert found == {
        0: ('A"B\\', {"c": 0, "p": 1.5, "s": 'A"B\\', "t": -3, "v": 2}), 1: ("x\ny", {"c": 0, "p": 1, "s": "x\ny", "t": 3, "v": 2}),
    }
