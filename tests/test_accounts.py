"""Account queries against plain Python over the same fills, positions and trades."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest
from tidelake.jobs import connect, trades
from tidelake.plans import accounts as plan

DAY = 86_400_000
EIGHT = Decimal("0.00000001")
getcontext().prec = 60


def eight(x):
    return Decimal(x).quantize(EIGHT, ROUND_HALF_UP)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def queue_pnl(rows):
    """First in, first out with two queues."""
    groups = defaultdict(lambda: {"buy": [], "sell": []})
    for r in rows:
        side = (r["side"] or "").lower()
        if side in ("buy", "sell") and None not in (r["qty"], r["account_id"], r["symbol"], r["price"], r["filled_at"]) and eight(repr(r["qty"])) > 0:
            own = r["fill_id"]
            groups[r["account_id"], r["symbol"]][side].append(((r["filled_at"], own is None, own or 0, r["price"]), eight(repr(r["qty"])), eight(repr(r["price"]))))
    out = {}
    for key, sides in groups.items():
        buys, sells = ([[q, p] for _, q, p in sorted(sides[s])] for s in ("buy", "sell"))
        matched = pnl = Decimal(0)
        while buys and sells:
            q = min(buys[0][0], sells[0][0])
            matched, pnl = matched + q, pnl + q * (sells[0][1] - buys[0][1])
            for queue in (buys, sells):
                queue[0][0] -= q
                if not queue[0][0]:
                    queue.pop(0)
        rest = sum((q for q, _ in buys), Decimal(0)) - sum((q for q, _ in sells), Decimal(0))
        out[key] = (matched, eight(pnl), rest, eight(sum((q * p for q, p in buys + sells), Decimal(0))))
    return out


def test_realized_pnl_equals_queues(spark, folder):
    fills = connect.fills(spark, folder)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in plan.realized_pnl(fills).collect()}
    assert found == queue_pnl(fills.collect()) and found


def test_realized_pnl_with_one_busy_minute(spark):
    # made-up fills: many in one minute, on both sides of the last matched unit
    rows = [(i, 1, "A:B", ("buy", "SELL", "buy")[i % 3], 0.1 * (i % 7), 10 + i % 5 / 7, 60_000 * (i // 40)) for i in range(200)]
    fills = spark.createDataFrame(rows, "fill_id long, account_id long, symbol string, side string, qty double, price double, filled_at long")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in plan.realized_pnl(fills).collect()} == queue_pnl(fills.collect())


def test_ranks_with_one_account_holding_most_fills(spark, folder):
    from pyspark.sql import functions as F

    fills = connect.fills(spark, folder).withColumn("account_id", F.when(F.col("fill_id") % 5 > 0, 7).when(F.col("fill_id") % 2 > 0, F.col("account_id")))
    found = plan.fill_vwap_rank(fills, trades.trades(spark, folder)).collect()
    assert len(found) == fills.count()
    groups = defaultdict(list)
    for r in found:
        assert (r["rank"] is None) == (r["distance_bps"] is None)
        if r["rank"] is not None:
            groups[r["account_id"]].append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r["distance_bps"], r["fill_id"] is None, r["fill_id"] or 0) for r in rows]
        assert keys == sorted(keys)
