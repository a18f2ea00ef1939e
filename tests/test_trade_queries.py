"""Trade queries recomputed in plain Python from the same clean trades."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidelake.operators.trades import clean_trades, typed_trades
from tidelake.plans import bars

DAY, HOUR, MIN = 86_400_000, 3_600_000, 60_000
Q8 = Decimal("1e-8")


@pytest.fixture(params=["sf_small", "odd_dir"])
def records(request, spark):
    return spark.read.parquet(f"{request.getfixturevalue(request.param)}/topic_records.parquet")


def floor_log10(x: Decimal) -> int:
    k = x.adjusted()
    return k if x >= Decimal(10) ** k else k - 1


def test_hourly_vwap_and_histogram(records):
    trades = clean_trades(records)
    rows = [r for r in trades.collect() if r.v is not None and r.v > 0]
    hours, buckets = defaultdict(list), defaultdict(list)
    for r in rows:
        hours[(r.s, r.t - r.t % HOUR)].append(r)
        buckets[(r.s, floor_log10(r.p * r.v))].append(r.p * r.v)
    got = {(r.s, r.hour_ms): r for r in bars.hourly_vwap(trades).collect()}
    assert set(got) == set(hours)
    for key, group in hours.items():
        vol = sum(r.v for r in group)
        assert got[key].n_trades == len(group)
        assert got[key].vwap == pytest.approx(float(sum(r.p * r.v for r in group) / vol), rel=1e-12)
    hist = {(r.s, r.bucket): (r.n_trades, r.notional) for r in bars.trade_size_histogram(trades).collect()}
    assert hist == {k: (len(v), sum(v).quantize(Q8, ROUND_HALF_UP)) for k, v in buckets.items()}


def test_daily_returns_volatility_leaderboard(records):
    trades = clean_trades(records)
    daily = bars.daily_bars(trades)
    by_symbol = defaultdict(list)
    for r in daily.collect():
        by_symbol[r.s].append(r)
    expected_ret = {}
    for s, days in by_symbol.items():
        days.sort(key=lambda r: r.day_ms)
        for prev, r in zip([None] + days, days):
            expected_ret[(s, r.day_ms)] = None if prev is None else r.close_p / prev.close_p - 1
    got = {(r.s, r.day_ms): r.ret for r in bars.daily_returns(daily).collect()}
    assert got.keys() == expected_ret.keys()
    for k, v in expected_ret.items():
        assert (got[k] is None) if v is None else got[k] == pytest.approx(v, rel=1e-12)

    minutes = defaultdict(list)
    for r in bars.minute_bars(trades).collect():
        minutes[(r.s, r.minute_ms - r.minute_ms % DAY)].append(r)
    vol = {(r.s, r.day_ms): (r.n_bars, r.realized_vol) for r in bars.realized_volatility(bars.minute_bars(trades)).collect()}
    for key, group in minutes.items():
        group.sort(key=lambda r: r.minute_ms)
        rs = [math.log(b.close_p / a.close_p) for a, b in zip(group, group[1:])]
        assert vol[key][0] == len(group)
        assert vol[key][1] == pytest.approx(math.sqrt(sum(x * x for x in rs)), rel=1e-9, abs=1e-12)

    per_day = defaultdict(list)
    for r in daily.collect():
        per_day[r.day_ms].append(r)
    board = {(r.day_ms, r.rank): (r.s, r.share) for r in bars.symbol_leaderboard(daily).collect()}
    for day, group in per_day.items():
        total = sum(r.notional for r in group)
        ranked = sorted(group, key=lambda r: (-r.notional, r.s))[:10]
        for i, r in enumerate(ranked, 1):
            assert board[(day, i)][0] == r.s
            assert board[(day, i)][1] == pytest.approx(r.notional / total, rel=1e-9)
    assert len(board) == sum(min(10, len(g)) for g in per_day.values())


def test_largest_last_prices_scalars(records):
    trades = clean_trades(records)
    rows = trades.collect()
    with_v = [r for r in rows if r.v is not None]
    ranked = sorted(with_v, key=lambda r: (-(r.p * r.v), r.t, r.s, -r.v))[:100]
    got = bars.largest_trades(trades).orderBy("rank").collect()
    assert [(r.s, r.t, r.p, r.v) for r in got] == [(r.s, r.t, r.p, r.v) for r in ranked]
    assert [r.notional for r in got] == [(r.p * r.v).quantize(Q8, ROUND_HALF_UP) for r in ranked]

    latest = {}
    counts = Counter(r.s for r in rows)
    for r in rows:
        if r.s not in latest or (r.t, r.p) > latest[r.s]:
            latest[r.s] = (r.t, r.p)
    got = {r.s: (r.last_t, r.last_p, r.n_trades) for r in bars.last_prices(trades).collect()}
    assert got == {s: (t, p, counts[s]) for s, (t, p) in latest.items()}

    typed = [r for r in typed_trades(records).collect() if r.s is not None and r.t is not None]
    scalars = Counter(
        (r.s, r.exchange, r.pair, r.notional) for r in bars.trade_scalars(typed_trades(records)).collect()
    )
    expected = Counter(
        (
            r.s,
            r.s.split(":", 1)[0],
            r.s.split(":", 1)[1] if ":" in r.s else None,
            None if r.p is None or r.v is None else (r.p * r.v).quantize(Q8, ROUND_HALF_UP),
        )
        for r in typed
    )
    assert scalars == expected


def test_sliding_volume_and_rollup(records):
    trades = clean_trades(records)
    rows = trades.collect()
    windows = defaultdict(list)
    for r in rows:
        last = r.t - r.t % MIN
        for k in range(5):
            windows[(r.s, last - k * MIN)].append(r)
    got = {
        (r.s, int(r.window_start.timestamp() * 1000)): r.n_trades for r in bars.sliding_volume(trades).collect()
    }
    assert got == {k: len(v) for k, v in windows.items()}
    groups = defaultdict(list)
    for r in rows:
        groups[(r.s, r.t - r.t % DAY, 0)].append(r.p)
        groups[(r.s, None, 1)].append(r.p)
        groups[(None, None, 3)].append(r.p)
    got = {(r.s, r.day_ms, r.level): (r.n_trades, r.n_prices) for r in bars.trade_rollup(trades).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in groups.items()}
