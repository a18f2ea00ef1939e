"""Topic audits checked against plain-Python counts."""

from collections import Counter

import pytest

from tidelake.plans.topics import offset_gaps, topic_redeliveries


@pytest.fixture(params=["sf_small", "odd_dir"])
def records(request, spark):
    return spark.read.parquet(f"{request.getfixturevalue(request.param)}/topic_records.parquet")


def brute_gaps(rows):
    by_part = {}
    for t, p, o in rows:
        by_part.setdefault((t, p), set()).add(o)
    gaps = set()
    for (t, p), offsets in by_part.items():
        ordered = sorted(offsets)
        for a, b in zip(ordered, ordered[1:]):
            if b > a + 1:
                gaps.add((t, p, a + 1, b - 1, b - a - 1))
    return gaps


@pytest.mark.parametrize("range_size", [7, 1 << 20])
def test_offset_gaps_any_range_size(records, range_size):
    rows = [(r.topic, r.partition, r.offset) for r in records.select("topic", "partition", "offset").collect()]
    got = {tuple(r) for r in offset_gaps(records, range_size).collect()}
    assert got == brute_gaps(rows)


def test_redeliveries(records):
    counts = Counter((r.topic, r.partition, r.offset) for r in records.collect())
    expected = {k + (n,) for k, n in counts.items() if n > 1}
    assert {tuple(r) for r in topic_redeliveries(records).collect()} == expected


def test_made_up_gaps(spark):
    # invented offsets: a gap inside a range and one across ranges
    rows = [("t", 0, o) for o in [0, 1, 2, 5, 6, 20, 21]] + [("t", 1, 3), ("t", 1, 3)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = {tuple(r) for r in offset_gaps(df, 8).collect()}
    assert got == {("t", 0, 3, 4, 2), ("t", 0, 7, 19, 13)}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_queries_match_reference_sql(spark, request, which):
    import duckdb

    from tidelake.plans.topics import (
        OFFSET_GAPS_SQL,
        REDELIVERIES_SQL,
        THROUGHPUT_SQL,
        topic_throughput,
    )

    folder = request.getfixturevalue(which)
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW topic_records AS SELECT * FROM read_parquet('{folder}/topic_records.parquet')")
    pairs = [
        (REDELIVERIES_SQL, topic_redeliveries(records)),
        (OFFSET_GAPS_SQL, offset_gaps(records)),
        (THROUGHPUT_SQL, topic_throughput(records)),
    ]
    for sql, df in pairs:
        expected = Counter(tuple(r) for r in con.execute(sql).fetchall())
        assert Counter(tuple(r) for r in df.collect()) == expected


def test_late_trades_and_quality(records):
    from datetime import timezone

    from test_trade_parse import expected_row

    from tidelake.plans.topics import ingest_quality, late_trades

    distinct = {}
    for r in records.collect():
        distinct[(r.topic, r.partition, r.offset)] = r
    late, quality = set(), Counter()
    for rid, r in distinct.items():
        c, p, s, t, v = expected_row(r.value, 22)
        broker = int(r.timestamp.replace(tzinfo=timezone.utc).timestamp() * 1000)
        day = r.timestamp.date()
        is_late = t is not None and broker - t > 60_000
        if is_late:
            late.add(rid + (s, t, broker - t))
        unreadable = r.value is not None and all(x is None for x in (c, p, s, t, v))
        quality[(r.topic, day, "n")] += 1
        quality[(r.topic, day, "null")] += r.value is None
        quality[(r.topic, day, "unreadable")] += unreadable
        quality[(r.topic, day, "no_price")] += p is None and r.value is not None and not unreadable
        quality[(r.topic, day, "zero")] += p is not None and p == 0
        quality[(r.topic, day, "overflow")] += p is not None and abs(p) >= 10_000
        quality[(r.topic, day, "late")] += is_late
    got = {(r.topic, r.partition, r.offset, r.s, r.t, r.lag_ms) for r in late_trades(records).collect()}
    assert got == late
    for r in ingest_quality(records).collect():
        key = (r.topic, r.day)
        assert (r.n_records, r.n_null_value, r.n_unreadable, r.n_no_price, r.n_zero_price, r.n_overflow, r.n_late) == (
            quality[key + ("n",)], quality[key + ("null",)], quality[key + ("unreadable",)],
            quality[key + ("no_price",)], quality[key + ("zero",)], quality[key + ("overflow",)],
            quality[key + ("late",)],
        )
