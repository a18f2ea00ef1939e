"""Queries over everything landed about an account, against plain Python over the records' JSON."""

import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest

from tidelake.functions.trades import PARITY_DECIMAL, trade_schema
from tidelake.jobs import table, trades
from tidelake.plans import positions, repairs
from tidelake.workspace import fresh_name

getcontext().prec = 60


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def eight(x):
    return Decimal(x if isinstance(x, Decimal) else repr(x)).quantize(Decimal("0.00000001"), ROUND_HALF_UP)


def read(raw):
    """A key or value without its wrapper; None if it can't be read."""
    try:
        found = json.loads(bytes(raw or b"").decode())
    except ValueError:
        return None
    return found["payload"] if isinstance(found, dict) and "schema" in found and "payload" in found else found


def records(spark, folder, *names):
    """Distinct records by topic, partition and offset: key and value."""
    return {
        (r["topic"], r["partition"], r["offset"]): (read(r["key"]), read(r["value"]))
        for name in names for r in table(spark, folder, name).collect()
    }


def test_desk_limits(spark):
    # made-up positions and traders
    marks = [("X:AUSD", "1.5"), ("X:AUSD", "-2"), ("X:BUSDT", "9"), ("X:CUSD", None), ("X:DUSD", "3.00000001")]
    marks = spark.createDataFrame([(s, m and Decimal(m)) for s, m in marks], "symbol string, mark decimal(38,8)")
    symbols = spark.createDataFrame([("X:AUSD", "late", 2), ("X:AUSD", "one", 1), ("X:BUSDT", "one", 3), ("X:DUSD", "two", 4)], "s string, desk string, row_no int")
    traders = spark.createDataFrame([("one", "4"), ("one", "1e3"), ("two", "003"), (None, None), ("three", "5\n")], "desk string, limit_usd string")
    found = {r["desk"]: tuple(r)[1:] for r in positions.desk_limits(marks, symbols, traders).collect()}
    assert found == {
        "one": (2, 4, 3, 2, Decimal("3.5"), False), "two": (1, 3, 1, 1, Decimal("3.00000001"), True),
        "three": (1, 0, 0, 0, 0, False), None: (1, 0, 1, 0, 0, False),
    }


def test_only_wrong_trades_differ(spark):
    rows = lambda *trades: spark.createDataFrame([(None, None, s, t, None) for s, t in trades], repairs.trade_schema())
    found = repairs.content_differences(rows((None, None), ("a", 1), ("a", 1), ("b", 2)), rows((None, None), (None, None), ("a", 1), ("b", 2)))
    assert {(r["s"], r["n_table"], r["n_topic"]) for r in found.collect()} == {(None, 1, 2), ("a", 2, 1)}


def test_repair_reads_the_topic_once(spark):
    # made-up records: one landed twice, two with the same trade, an unreadable one and one without a value
    values = ['{"c":1,"p":12345.5,"s":"A:B","t":1,"v":2}', '{"s":"A:B","t":2}', '{"s":"A:B","t":2}', "{", None]
    landed = [(v and bytearray(v.encode()), "trades", 0, i) for i, v in enumerate(values)]
    landed.append(landed[0])
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    records = spark.createDataFrame(spark.sparkContext.parallelize(landed, 2).map(counted), "value binary, topic string, partition int, offset long")
    rows = [(None, None, "A:B", 1, None), (None, None, "A:B", 2, None), (None, None, None, None, None), (None, None, None, None, None), (None, None, "gone", 3, None)]
    damaged = spark.createDataFrame(rows, trade_schema(PARITY_DECIMAL))
    name = fresh_name("repaired")
    wrong = repairs.repair_trade_table(damaged, records, name)
    assert read.value == len(landed)
    large = (Decimal(1), Decimal("12345.5"), "A:B", 1, Decimal(2))
    assert {tuple(r) for r in wrong.collect()} == {(*large, 0, 1), (*rows[0], 1, 0), (*rows[1], 1, 2), (*rows[4], 1, 0)}
    assert Counter(map(tuple, spark.table(name).collect())) == {large: 1, rows[1]: 2, rows[2]: 2}
