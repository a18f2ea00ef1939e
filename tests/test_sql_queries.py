"""The SQL statements give the same rows as the DataFrame queries they restate."""

from collections import Counter

import pytest

from tidelake.operators.trades import clean_trades, typed_trades
from tidelake.plans import bars, sequences, sheets
from tidelake.plans import sql_queries as q
from tidelake.plans.catalog import run_sql


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    records = spark.read.parquet(f"{sf_small}/topic_records.parquet")
    exports = spark.read.parquet(f"{sf_small}/sheet_exports.parquet")
    typed_trades(records).createOrReplaceTempView("t_trades")
    tiers = sheets.refresh_sheet(exports, sheets.tiers_sheet(exports))
    tiers.createOrReplaceTempView("t_tiers")
    return clean_trades(records), tiers, exports


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _sql(spark, statement, **kw):
    return run_sql(spark, statement.format(clean=q.CLEAN_TRADES.format(trades="t_trades"), **kw),
                   attempts=1)


def test_sql_matches_dataframes(spark, tables):
    trades, tiers, exports = tables
    assert _rows(_sql(spark, q.SQL_DAILY_BARS)) == _rows(bars.daily_bars(trades))
    assert _rows(_sql(spark, q.SQL_ROLLUP)) == _rows(bars.trade_rollup(trades))
    assert _rows(_sql(spark, q.SQL_JOIN, tiers="t_tiers")) == _rows(sheets.tier_trades(trades, tiers))
    assert _rows(_sql(spark, q.SQL_UNLISTED, tiers="t_tiers")) == _rows(sheets.unlisted_symbols(trades, tiers))
    assert _rows(_sql(spark, q.SQL_WINDOW)) == _rows(sequences.trade_sequence(trades))
    top = _sql(spark, q.SQL_TOP_K, k="100", from_ms=str(-(2**62)), to_ms=str(2**62))
    assert _rows(top) == _rows(bars.largest_trades(trades))
    scalars = run_sql(spark, q.SQL_SCALARS.format(trades="t_trades"), attempts=1)
    assert _rows(scalars) == _rows(bars.trade_scalars(spark.table("t_trades")))


def test_set_ops_match_multiset_diff(spark, tables):
    _, _, exports = tables
    ids = sheets.newest_tier_exports(exports, 2)
    a, b = ids[-1], ids[0]
    for name, export_id in (("t_sheet_a", a), ("t_sheet_b", b)):
        split = sheets.split_exports(exports.where(f"export_id = {export_id}"))
        sheets.export_rows(split, sheets.TIER_COLUMNS).createOrReplaceTempView(name)
    got = Counter((r.status,) + tuple(r)[1:] for r in run_sql(
        spark, q.SQL_SET_OPS.format(sheet_a="t_sheet_a", sheet_b="t_sheet_b"), attempts=1).collect())
    expected = Counter()
    for r in sheets.sheet_changes(exports, a, b).collect():
        expected[(r.status, r.s, r.tier, r.desk, r.lot_size, r.notes)] += r.n
    assert got == expected
