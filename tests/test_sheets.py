"""Sheet judging and loading on invented exports with the awkward cases."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidelake.plans import sheets
from tidelake.plans.sheets import (
    SheetRejected,
    load_sheet,
    refresh_sheet,
    refresh_sheet_append,
    sheet_changes,
    sheet_load_history,
)
from tidelake.workspace import fresh_name

# invented sheet contents, not real exports
GOOD = "S,Tier,Desk,Lot_Size,Notes\r\nA:X,1,Spot,1,\r\nB:Y,2,Perps,010,\"a, b\"\r\n"
NEWER = "S,Tier,Desk,Lot_Size,Notes\nA:X,1,Spot,1,\nC:Z,3,Spot,1,\"multi\nline\"\n"
REORDERED = "Tier,S\n9,A:X\n"
EXTRA = "S,Tier,Desk,Lot_Size,Notes,Owner\nA:X,1,Spot,1,,ops\n"
RAGGED = "S,Tier\nA:X\n"
DUP_HEADER = "S,Tier,tier\nA:X,1,2\n"
HEADER_ONLY = "S,Tier,Desk\n"
TOO_LONG = "S,Tier\nA:X," + "x" * 256 + "\n"


def exports(spark, bodies, sheet="sheet-a"):
    rows = [
        (i + 1, sheet, datetime(2026, 3, 2, 0, i), f"f{i}.csv", body) for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "export_id bigint, sheet_id string, exported_at timestamp, file_name string, content string"
    )


def test_history_reasons(spark):
    df = exports(spark, [HEADER_ONLY, GOOD, RAGGED, DUP_HEADER, TOO_LONG, EXTRA, REORDERED, NEWER, ""])
    got = {r.export_id: (r.accepted, r.reason, r.n_rows) for r in sheet_load_history(df).collect()}
    assert got == {
        1: (False, "empty", None),
        2: (True, None, 2),
        3: (False, "ragged", None),
        4: (False, "bad_header", None),
        5: (False, "too_long", None),
        6: (False, "unknown_column", None),
        7: (True, None, 1),
        8: (True, None, 2),
        9: (False, "empty", None),
    }


def test_refresh_overwrite_and_append(spark):
    df = exports(spark, [GOOD, EXTRA, REORDERED, NEWER])
    latest = refresh_sheet(df, "sheet-a")
    assert latest.columns == ["s", "tier", "desk", "lot_size", "notes"]
    assert sorted(map(tuple, latest.collect())) == [
        ("A:X", "1", "Spot", "1", ""), ("C:Z", "3", "Spot", "1", "multi\nline")
    ]
    appended = sorted(map(tuple, refresh_sheet_append(df, "sheet-a").collect()))
    assert ("A:X", "9", None, None, None) in appended
    assert len(appended) == 2 + 1 + 2


def test_changes_multiset(spark):
    df = exports(spark, [GOOD, NEWER])
    got = {(r.status, r.s, r.n) for r in sheet_changes(df, 1, 2).collect()}
    assert got == {("kept", "A:X", 1), ("removed", "B:Y", 1), ("added", "C:Z", 1)}
    same = {(r.status, r.n) for r in sheet_changes(df, 1, 1).collect()}
    assert same == {("kept", 1)}


def test_load_sheet_validates_before_writing(spark):
    df = exports(spark, [GOOD, RAGGED, REORDERED, EXTRA])
    name = fresh_name("sheet_test")
    assert load_sheet(spark, df, 1, name).count() == 2
    with pytest.raises(SheetRejected):
        load_sheet(spark, df, 2, name)
    with pytest.raises(SheetRejected):
        load_sheet(spark, df, 4, name)
    assert spark.table(name).count() == 2
    rows = load_sheet(spark, df, 3, name, append=True).collect()
    assert len(rows) == 3 and ("A:X", "9", None, None, None) in map(tuple, rows)
    assert load_sheet(spark, df, 3, name).count() == 1


def refresh_accepted(df):
    return sheet_load_history(df).where("accepted and sheet_id = 'sheet-a'").count()


@pytest.mark.parametrize("append", [False, True])
def test_streamed_refresh_equals_batch(spark, append, tmp_path):
    from tidelake.streaming import pipelines as run

    # invented exports landed in two files, the second after a restart
    df = exports(spark, [HEADER_ONLY, GOOD, RAGGED, EXTRA, REORDERED, NEWER])
    landing = f"{tmp_path}/landing"
    for part in ["export_id <= 3", "export_id > 3"]:
        df.where(part).coalesce(1).write.mode("append").parquet(landing)
        run.start_sheet_refresh(spark, landing, "sheet-a", f"{tmp_path}/t", f"{tmp_path}/c",
                                append=append, max_files_per_trigger=1)
    got = run.read_refreshed_sheet(spark, f"{tmp_path}/t", append)
    assert len(list(tmp_path.glob("t/load=*"))) == refresh_accepted(df)
    expected = refresh_sheet_append(df, "sheet-a") if append else refresh_sheet(df, "sheet-a")
    assert sorted(map(tuple, got.select(*expected.columns).collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)


def test_refresh_jobs_do_not_grow_with_exports(spark, tmp_path):
    from tidelake.streaming import pipelines as run

    # made-up exports, each accepted
    jobs = []
    for n in (2, 12):
        exports(spark, [GOOD, NEWER] * (n // 2)).coalesce(1).write.parquet(f"{tmp_path}/landing{n}")
        query = run.start_sheet_refresh(spark, f"{tmp_path}/landing{n}", "sheet-a", f"{tmp_path}/t{n}", f"{tmp_path}/c{n}", append=True)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))))
        assert run.read_refreshed_sheet(spark, f"{tmp_path}/t{n}", append=True).count() == 2 * n
    assert 0 < jobs[0] == jobs[1]


def test_interrupted_refresh_goes_on(spark, tmp_path, monkeypatch):
    from tidelake.streaming import pipelines as run

    # made-up exports with columns named like the folders that a refresh writes
    bodies = [f"Load,Export0\na{k},b{k}\n" for k in range(4)]
    exports(spark, bodies).coalesce(1).write.parquet(f"{tmp_path}/landing")
    add, moved = run._add_folder, []

    def stops_at_third(session, written, path):
        if len(moved) == 2:
            (tmp_path / "t" / "load=0.2").mkdir()
            (tmp_path / "t" / "load=0.2" / "half").write_text("half a file")
            raise OSError("made-up failure")
        moved.append(path)
        add(session, written, path)

    places = f"{tmp_path}/landing", "sheet-a", f"{tmp_path}/t", f"{tmp_path}/c"
    monkeypatch.setattr(run, "_add_folder", stops_at_third)
    with pytest.raises(Exception, match="made-up failure"):
        run.start_sheet_refresh(spark, *places, append=True)
    assert run.read_refreshed_sheet(spark, places[2], append=True).count() == 2
    monkeypatch.setattr(run, "_add_folder", add)
    run.start_sheet_refresh(spark, *places, append=True)
    table = run.read_refreshed_sheet(spark, places[2], append=True)
    assert table.columns == ["load", "export0"]
    assert sorted(map(tuple, table.collect())) == [(f"a{k}", f"b{k}") for k in range(4)]
    assert [tuple(r) for r in run.read_refreshed_sheet(spark, places[2]).collect()] == [("a3", "b3")]


def test_asof_tiers(spark):
    from decimal import Decimal

    from tidelake.plans.sheets import asof_tier_trades

    # invented tiers exports a minute apart and trades around them, one a day later
    bodies = [
        "S,Tier\nA:X,1\nA:X,9\n",
        RAGGED,
        "S,Tier\nA:X,2\nB:Y,3\n",
    ]
    df = exports(spark, bodies)
    t0 = int(datetime(2026, 3, 2, 0, 0).timestamp() * 1000)
    rows = [("A:X", t0 - 1), ("A:X", t0), ("B:Y", t0 + 30_000), ("A:X", t0 + 60_000),
            ("A:X", t0 + 120_000), ("B:Y", t0 + 86_400_000 * 2), ("C:Z", t0 + 150_000)]
    trades = spark.createDataFrame(
        [(s, t, Decimal("1.00000000")) for s, t in rows], "s string, t bigint, p decimal(18,8)"
    )
    got = {(r.s, r.t): (r.export_id, r.tier) for r in asof_tier_trades(trades, df, "sheet-a").collect()}
    assert got == {
        ("A:X", t0 - 1): (None, None),
        ("A:X", t0): (1, "1"),
        ("B:Y", t0 + 30_000): (1, None),
        ("A:X", t0 + 60_000): (1, "1"),
        ("A:X", t0 + 120_000): (3, "2"),
        ("B:Y", t0 + 86_400_000 * 2): (3, "3"),
        ("C:Z", t0 + 150_000): (3, None),
    }
    # an export 0.4 ms after a trade isn't in force yet; times far outside the calendar have a row too
    late = df.withColumn("exported_at", df.exported_at + F.expr("INTERVAL '0.0004' SECOND"))
    ends = [t0, t0 + 1, 2**63 - 1, -(2**63)]
    trades = spark.createDataFrame([("A:X", t, Decimal("1")) for t in ends], "s string, t bigint, p decimal(18,8)")
    got = {r.t: r.export_id for r in asof_tier_trades(trades, late, "sheet-a").collect()}
    assert got == dict(zip(ends, [None, 1, 3, None]))


def _python_records(text):
    import csv
    import io

    if text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return []
    return [row if row else [""] for row in csv.reader(io.StringIO(text, newline=""))]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_history_matches_python_csv(spark, request, which):
    df = spark.read.parquet(f"{request.getfixturevalue(which)}/sheet_exports.parquet")
    rows = sorted(df.collect(), key=lambda r: (r.exported_at, r.export_id))
    table_columns, expected = {}, {}
    for r in rows:
        records = _python_records(r.content)
        header = [h.lower() for h in records[0]] if records else None
        data = records[1:]
        reason = None
        if not data:
            reason = "empty"
        elif any(h == "" for h in header) or len(set(header)) != len(header):
            reason = "bad_header"
        elif any(len(x) != len(header) for x in data):
            reason = "ragged"
        elif any(len(c) > 255 for x in records for c in x):
            reason = "too_long"
        elif r.sheet_id in table_columns and any(h not in table_columns[r.sheet_id] for h in header):
            reason = "unknown_column"
        if reason is None and r.sheet_id not in table_columns:
            table_columns[r.sheet_id] = header
        expected[r.export_id] = (reason is None, reason, len(data) if reason is None else None)
    got = {r.export_id: (r.accepted, r.reason, r.n_rows) for r in sheet_load_history(df).collect()}
    assert got == expected


def _long_exports(spark):
    """Made-up tiers exports in one partition, with more text than is split at a time."""
    rows = [(k, "tiers", datetime(2026, 3, 2, k), "s,tier,desk\n" + "".join(f"X:{i},t{k},d{i % 7}\n" for i in range(20_000))) for k in range(5)]
    return spark.createDataFrame(rows, "export_id long, sheet_id string, exported_at timestamp_ntz, content string").coalesce(1)


def test_unlisted_symbols_of_long_exports(spark):
    trades = spark.createDataFrame([("X:19999", 1), ("Y:1", 2), ("Y:1", 5)], "s string, t long")
    found = sheets.unlisted_symbols(trades, sheets.refresh_sheet(_long_exports(spark), "tiers"))
    assert [tuple(r) for r in found.collect()] == [("Y:1", 2, 2, 5)]


def test_tier_trades_of_long_exports(spark):
    trades = spark.createDataFrame([("X:19999", 1, 2, 3), ("Y:1", 2, 2, 3)], "s string, t long, p int, v int")
    found = sheets.tier_trades(trades, sheets.refresh_sheet(_long_exports(spark), "tiers"))
    assert [tuple(r) for r in found.collect()] == [("X:19999", 1, 2, 3, "t4", "d0")]
