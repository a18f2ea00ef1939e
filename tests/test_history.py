"""Tier periods and restated bars against plain Python."""

from collections import defaultdict
from datetime import datetime, timezone

import pytest

from tidelake.jobs import sheets as sheet_jobs
from tidelake.jobs import trades as trade_jobs
from tidelake.operators.sheets import judge_exports
from tidelake.plans.sheets import tier_history

DAY = 86_400_000


def periods(judged):
    """Walk each sheet's accepted exports in order, keeping the open period of every symbol."""
    sheets = defaultdict(list)
    for r in judged:
        if r["accepted"] and {"s", "tier", "desk"} <= set(r["table_columns"]):
            sheets[r["sheet_id"]].append(r)
    out = {}
    for sheet, exports in sheets.items():
        exports.sort(key=lambda r: (r["exported_at"], r["export_id"]))
        open_ = {}
        for r in exports:
            state = {}
            for record in r["data"]:
                cells = dict(zip(r["header"], record))
                if cells.get("s") is not None:
                    state.setdefault(cells["s"], (cells.get("tier"), cells.get("desk")))
            for s in list(open_):
                if state.get(s) != open_[s][1:3]:
                    out[sheet, s, open_[s][0]] = (*open_.pop(s)[1:4], r["exported_at"], n[s])
            n = {s: n[s] + 1 if s in open_ else 1 for s in state} if open_ else dict.fromkeys(state, 1)
            for s, x in state.items():
                open_.setdefault(s, (r["export_id"], *x, r["exported_at"]))
        for s, x in open_.items():
            out[sheet, s, x[0]] = (*x[1:], None, n[s])
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tier_history(spark, data_root, name):
    exports = spark.read.parquet(f"{data_root}/{name}/sheet_exports.parquet")
    expected = periods(judge_exports(exports).collect())
    found = {(r["sheet_id"], r["s"], r["first_export_id"]): tuple(r)[3:] for r in sheet_jobs.tier_history(spark, f"{data_root}/{name}").collect()}
    assert found == expected and found


def test_an_export_landed_twice_changes_only_counts(spark):
    # invented exports: a symbol leaves and comes back, another changes its desk
    bodies = ["S,Tier,Desk\nA,1,x\nB,1,x\nA,2,y\n", "S,Tier,Desk\nA,1,x\nB,1,z\n", "S,Tier\n", "S,Tier\nB,1\n", "S,Tier,Desk\nA,1,x\n"]
    schema = "export_id long, sheet_id string, exported_at timestamp, file_name string, content string"
    history = lambda order: sorted(map(tuple, tier_history(spark.createDataFrame(
        [(10 * k + i, "sheet", datetime(2026, 3, 2, 0, k), "f", bodies[k]) for k, i in order], schema)).drop("n_exports").collect()), key=str)
    once = history([(k, 0) for k in range(5)])
    assert [r[1:5] for r in once] == [("A", 0, "1", "x"), ("A", 40, "1", "x"), ("B", 0, "1", "x"), ("B", 10, "1", "z"), ("B", 30, "1", None)]
    assert history([(k, 0) for k in range(5)] + [(1, 1)]) == once


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_restated_bars(spark, data_root, name):
    from pyspark.sql import functions as F

    from tidelake.operators.trades import clean_trades

    folder, groups = f"{data_root}/{name}", defaultdict(list)
    for r in clean_trades(spark.read.parquet(f"{folder}/topic_records.parquet"), "timestamp").collect():
        known = r["timestamp"].replace(tzinfo=timezone.utc).timestamp() * 1000
        groups[r["s"], r["t"] // DAY * DAY].append((r["t"], r["p"], r["v"] or 0, known >= r["t"] // DAY * DAY + DAY))

    def bar(rows):
        return (float(min(rows)[1]), float(max(r[1] for r in rows)), float(min(r[1] for r in rows)), float(max(r[:2] for r in rows)[1]), float(sum(r[2] for r in rows))) if rows else (None,) * 5

    expected = {k: (len(rows), sum(r[3] for r in rows), *bar(rows), *bar([r for r in rows if not r[3]])) for k, rows in groups.items() if any(r[3] for r in rows)}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in trade_jobs.restated_bars(spark, folder).collect()} == expected
