"""Queries keep working when trade times lie at the limits of 64 bits or a topic has nothing to read."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tidelake.jobs import connect, frames, streams, topics, trades

LIMITS = (-(2**63), 2**63 - 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # made-up records: ordinary trades and two at the limits of time, in one session of frames too
    path, now = str(tmp_path_factory.mktemp("limits")), datetime(2026, 3, 2, 10, 30)
    base = 1_772_447_400_000
    items = [{"c": 0, "p": 2.0, "s": "A:B", "t": t, "v": 1.0} for t in (base, base + 1, *LIMITS)]
    rows = [(b"A:B", json.dumps(x).encode(), "mkt.trades.v1", 0, i, now) for i, x in enumerate(items)]
    land = lambda rows, schema, name: pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{path}/{name}.parquet")
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp_ntz"
    land(rows, schema, "topic_records")
    frame = json.dumps({"type": "trade", "data": items})
    land([(1, now, 7, frame)], "frame_id long, received_at timestamp_ntz, conn_id long, frame string", "feed_frames")
    none = [(b"k", None, topic, 0, 0, now) for topic in ("ops.fills", "ops.balances")]
    land(none, schema, "connect_records")
    return path


def test_extreme_trade_times(spark, folder):
    assert [r["n_late"] for r in topics.ingest_quality(spark, folder).collect()] == [1]
    assert [(r["n_trades"], r["n_late"]) for r in frames.frame_latency(spark, folder).collect()] == [(4, 0)]
    assert sorted(r["n_trades"] for r in trades.trading_sessions(spark, folder).collect()) == [1, 1, 2]
    windows = trades.sliding_volume(spark, folder).where("window_start > timestamp'2026-01-01'").collect()
    assert [r["n_trades"] for r in windows if r["window_start"].year == 2026] == [2] * 5
    assert streams.watermarked_minute_bars(spark, folder).where("s = 'A:B'").count() <= 1


def test_topics_without_readable_records(spark, folder):
    assert streams.sink_topics(spark, folder).collect() == []
    assert connect.current_balances(spark, folder).collect() == []
    assert connect.fills(spark, folder).columns == streams.sink_topics(spark, folder).columns


def test_hours_do_not_depend_on_the_session(spark, sf_small):
    found = []
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append([sorted(q(spark, sf_small).selectExpr("unix_millis(hour)", "n_trades").collect()) for q in (frames.frame_latency, frames.frame_kind_counts)])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
