"""Products and times that must not depend on the size of a value or on the session."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from tidelake.functions.columns import instant
from tidelake.plans import bars, topics
from tidelake.plans import sql_queries as q
from tidelake.plans.catalog import is_query, run_sql

PAIRS = [
    ("1500000000.1234567812345678", "1"),
    ("0.0000000100000000", "0.5"),
    ("95000.1234567800000001", "123456789.8765432112345678"),
    ("-3.0000000050000000", "1"),
    ("99999999999.9999999999999999", "99999999999.9999999999999999"),
    (None, "2"),
]


def test_notional_is_exact_at_every_size(spark):
    rows = [("X:AB", 60_000 * i, *(None if x is None else Decimal(x) for x in pair)) for i, pair in enumerate(PAIRS)]
    rows += [("X:AB", 2**63 - 1, Decimal(1), Decimal(1)), ("X:AB", -(2**63), Decimal(10) ** 21, Decimal(10) ** 21)]
    typed = spark.createDataFrame(rows, "s string, t long, p decimal(38,16), v decimal(38,16)")
    with localcontext(prec=80):
        want = [None if a is None else (Decimal(a) * Decimal(b)).quantize(Decimal("1e-8"), ROUND_HALF_UP) for a, b in PAIRS]
    found = bars.trade_scalars(typed).collect()
    assert [r.notional for r in found] == want + [Decimal(1), None]
    assert [r.ts is None for r in found] == [False] * len(PAIRS) + [True, True]
    typed.createOrReplaceTempView("exact_trades")
    assert run_sql(spark, q.SQL_SCALARS.format(trades="exact_trades"), attempts=1).collect() == found


def test_stored_times_are_utc_in_every_session(spark, sf_small):
    records = spark.read.parquet(f"{sf_small}/topic_records.parquet")
    # the second time does not exist on New York's clocks
    times = spark.createDataFrame([(datetime(2026, 3, 2, 1),), (datetime(2026, 3, 8, 2, 30, 0, 123456),), (None,)], "at timestamp_ntz")
    want = [1772413200000000, 1772937000123456, None]
    late = topics.late_trades(records).count()
    zone = "spark.sql.session.timeZone"
    spark.conf.set(zone, "America/New_York")
    try:
        assert [r[0] for r in times.select(F.unix_micros(instant(F.col("at")))).collect()] == want
        assert topics.late_trades(records).count() == late
    finally:
        spark.conf.set(zone, "UTC")


def test_only_queries_are_planned_again(spark):
    assert is_query(spark, "WITH x AS (SELECT 1 AS a) SELECT a, a FROM x ORDER BY a LIMIT 3 -- last")
    assert not is_query(spark, "INSERT INTO nowhere VALUES (1)")
    assert not is_query(spark, "CREATE TABLE nowhere (a INT) USING parquet")
