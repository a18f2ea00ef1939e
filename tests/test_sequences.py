"""Ordered per-symbol scans against a plain-Python walk over each symbol's trades.

The session's eight range partitions split the busiest symbols across tasks,
so the carried state between partitions is exercised too.
"""

from collections import Counter
from decimal import Decimal

import pytest

from tidelake.operators.trades import clean_trades
from tidelake.plans import sequences

DAY = 86_400_000


@pytest.fixture(params=["sf_small", "odd_dir"])
def trades(request, spark):
    folder = request.getfixturevalue(request.param)
    return clean_trades(spark.read.parquet(f"{folder}/topic_records.parquet"))


def by_symbol(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r.s, []).append(r)
    for s in groups:
        groups[s].sort(key=lambda r: (r.t, r.p, Decimal(-1) if r.v is None else r.v))
    return groups


def test_trade_sequence(trades):
    expected = Counter()
    for s, rows in by_symbol(trades.collect()).items():
        for i, r in enumerate(rows):
            window = [x.v for x in rows[max(0, i - 9): i + 1] if x.v is not None]
            change = None if i == 0 else r.p - rows[i - 1].p
            expected[(s, r.t, r.p, r.v, i + 1, change, sum(window, Decimal(0)))] += 1
    got = Counter(
        (r.s, r.t, r.p, r.v, r.trade_no, r.price_change, r.moving_volume)
        for r in sequences.trade_sequence(trades).collect()
    )
    assert got == expected


def test_price_spikes(trades):
    expected = set()
    for s, rows in by_symbol(trades.collect()).items():
        for prev, r in zip(rows, rows[1:]):
            if abs(r.p / prev.p - 1) > Decimal("0.05"):
                expected.add((s, r.t, r.p, prev.t, prev.p))
    got = {(r.s, r.t, r.p, r.prev_t, r.prev_p) for r in sequences.price_spikes(trades).collect()}
    assert got == expected


def test_ewma_and_sessions(trades):
    ewma, sessions = {}, Counter()
    for s, rows in by_symbol(trades.collect()).items():
        e = None
        for r in rows:
            e = float(r.p) if e is None else 0.1 * float(r.p) + 0.9 * e
            ewma[(s, r.t - r.t % DAY)] = e
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i].t - rows[i - 1].t >= 300_000:
                run = rows[start:i]
                sessions[(s, run[0].t, run[-1].t + 300_000, len(run))] += 1
                start = i
    got = {(r.s, r.day_ms): r.last_ewma for r in sequences.ewma_prices(trades).collect()}
    assert set(got) == set(ewma)
    for key, value in ewma.items():
        assert got[key] == pytest.approx(value, rel=1e-9)
    got_sessions = Counter(
        (r.s, int(r.session_start.timestamp() * 1000), int(r.session_end.timestamp() * 1000), r.n_trades)
        for r in sequences.trading_sessions(trades).collect()
    )
    assert got_sessions == sessions


def test_results_do_not_depend_on_batch_size(spark, sf_small):
    trades = clean_trades(spark.read.parquet(f"{sf_small}/topic_records.parquet"))
    queries = (sequences.trade_sequence, sequences.price_spikes, sequences.trading_sessions)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole = [Counter(map(tuple, query(trades).collect())) for query in queries]
    decayed = {(r.s, r.day_ms): r.last_ewma for r in sequences.ewma_prices(trades).collect()}
    spark.conf.set(size, "7")
    try:
        assert [Counter(map(tuple, query(trades).collect())) for query in queries] == whole
        again = {(r.s, r.day_ms): r.last_ewma for r in sequences.ewma_prices(trades).collect()}
    finally:
        spark.conf.unset(size)
    assert again == pytest.approx(decayed, rel=1e-12)
