"""Typed JSON topics: landing, balances and the self-describing encoding."""

import json

import pytest
from pyspark.sql import functions as F

from tidelake.operators.changes import POSITION_COLUMNS
from tidelake.operators.connect import FIELD_TYPES
from tidelake.plans.connect import current_balances, fills_table, wrap_connect


@pytest.fixture(params=["sf_small", "odd_dir"])
def records(request, spark):
    return spark.read.parquet(f"{request.getfixturevalue(request.param)}/connect_records.parquet")


def _payloads(records, topic):
    seen = {}
    for r in records.where(F.col("topic") == topic).collect():
        if r.value is None:
            continue
        try:
            doc = json.loads(bytes(r.value).decode("utf-8"))
        except ValueError:
            continue
        seen[(r.topic, r.partition, r.offset)] = doc
    return seen


def test_fills_land_once_each(records):
    expected = _payloads(records, "ops.fills")
    got = fills_table(records).collect()
    assert len(got) == len(expected)
    assert sorted(r.fill_id for r in got) == sorted(d["payload"]["fill_id"] for d in expected.values())


def test_balances_latest_wins(records):
    latest = {}
    for (topic, part, off), doc in _payloads(records, "ops.balances").items():
        p = doc["payload"]
        key = (p["account_id"], p["ccy"])
        rank = (p["as_of"], part, off)
        if key not in latest or latest[key][0] < rank:
            latest[key] = (rank, p["balance"])
    got = {(r.account_id, r.ccy): r.balance for r in current_balances(records).collect()}
    assert got == {k: v[1] for k, v in latest.items()}


def test_wrap_round_trip(spark, sf_small):
    base = spark.read.parquet(f"{sf_small}/position_rows.parquet")
    wrapped = wrap_connect(base).collect()
    rows = {r.position_id: r for r in base.collect()}
    for w in wrapped:
        value = json.loads(w.value)
        assert json.loads(w.key)["payload"] == {"position_id": w.position_id}
        fields = value["schema"]["fields"]
        assert [f["field"] for f in fields] == POSITION_COLUMNS
        assert [f["field"] for f in fields if f["optional"]] == ["avg_price"]
        payload = value["payload"]
        original = rows[w.position_id]
        assert set(payload) == set(POSITION_COLUMNS)
        for f in fields:
            assert f["type"] in FIELD_TYPES
        qty = payload["qty"]
        assert qty == f"{original.qty:.8f}"
