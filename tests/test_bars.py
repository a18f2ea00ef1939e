"""Bars and rankings checked by their roll-up laws and plain-Python recomputation."""

import pytest
from pyspark.sql import functions as F

from tidelake.operators.trades import clean_trades
from tidelake.plans import bars, sketches


@pytest.fixture(params=["sf_small", "odd_dir"])
def trades(request, spark):
    folder = request.getfixturevalue(request.param)
    return clean_trades(spark.read.parquet(f"{folder}/topic_records.parquet"))


def test_daily_bars_match_python(trades):
    rows = trades.collect()
    expected = {}
    for r in rows:
        key = (r.s, r.t - r.t % 86_400_000)
        expected.setdefault(key, []).append(r)
    got = {(r.s, r.day_ms): r for r in bars.daily_bars(trades).collect()}
    assert set(got) == set(expected)
    for key, group in expected.items():
        bar = got[key]
        first = min(group, key=lambda r: (r.t, r.p))
        last = max(group, key=lambda r: (r.t, r.p))
        assert bar.n_trades == len(group)
        assert bar.open_p == float(first.p) and bar.close_p == float(last.p)
        assert bar.high_p == float(max(r.p for r in group))
        assert bar.low_p == float(min(r.p for r in group))


def test_minutes_roll_up_to_days(trades):
    minutes = bars.minute_bars(trades).withColumn("day_ms", F.col("minute_ms") - F.col("minute_ms") % 86_400_000)
    rolled = minutes.groupBy("s", "day_ms").agg(
        F.sum("n_trades").alias("n"), F.max("high_p").alias("hi"), F.min("low_p").alias("lo")
    )
    days = {(r.s, r.day_ms): (r.n_trades, r.high_p, r.low_p) for r in bars.daily_bars(trades).collect()}
    assert {(r.s, r.day_ms): (r.n, r.hi, r.lo) for r in rolled.collect()} == days


def test_sketches_within_bounds(trades):
    exact = {
        (r.s, r.day_ms): r.n
        for r in trades.groupBy("s", (F.col("t") - F.col("t") % 86_400_000).alias("day_ms"))
        .agg(F.countDistinct("p").alias("n")).collect()
    }
    for r in sketches.approx_distinct_prices(trades).collect():
        n = exact[(r.s, r.day_ms)]
        assert abs(r.approx_prices - n) <= max(1 if n < 10 else 0, 0.15 * n)
    for r in sketches.approx_price_quantiles(trades).collect():
        assert r.p50 <= r.p95
