"""Frame validation against a plain-Python reading of the same rules."""

import json

import pytest

from tidelake.plans.frames import frame_kind_counts, frame_latency, frames_to_topic, rejected_frames


def expected_reason(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    kind = obj.get("type")
    if not isinstance(kind, str):
        return "no_type"
    if kind != "trade":
        return None
    data = obj.get("data")
    if not isinstance(data, list):
        return "no_data"
    for e in data:
        if not isinstance(e, dict) or not isinstance(e.get("s"), str):
            return "bad_trade"
        t = e.get("t")
        if isinstance(t, bool) or not isinstance(t, int) or not -(2**63) <= t < 2**63:
            return "bad_trade"
        for f in "cpv":
            x = e.get(f)
            if x is not None and (isinstance(x, bool) or not isinstance(x, (int, float))):
                return "bad_trade"
    return None


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_rejections_match_brute_force(spark, request, which):
    frames = spark.read.parquet(f"{request.getfixturevalue(which)}/feed_frames.parquet")
    rows = frames.select("frame_id", "frame").collect()
    expected = {r.frame_id: expected_reason(r.frame) for r in rows}
    got = {r.frame_id: r.reason for r in rejected_frames(frames).collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}
    published = frames_to_topic(frames)
    n_expected = sum(
        len(json.loads(text)["data"])
        for fid, text in {r.frame_id: r.frame for r in rows}.items()
        if expected[fid] is None and json.loads(text).get("type") == "trade"
    )
    assert published.count() == n_expected


def test_made_up_frames(spark):
    # invented frames covering each check
    rows = [
        (1, '{"type":"trade","data":[{"s":"A:BC","t":5,"p":1.5,"v":null}]}'),
        (2, '{"type":"trade","data":[{"s":"A:BC","t":5.0}]}'),
        (3, '{"type":"ping"} trailing'),
        (4, '{"type":"trade","data":null}'),
        (5, '{"type":7}'),
        (6, '{"type":"Trade","data":"anything"}'),
        (7, '{"type":"trade","data":[{"s":"A:BC","t":5,"c":["1"]}]}'),
        (8, '{"type":"trade","data":[]}'),
        (9, '{"type":"trade","data":[{"s":"A:BC","t":99999999999999999999}]}'),
    ]
    frames = spark.createDataFrame(
        [(i, f, 1, None) for i, f in rows], "frame_id bigint, frame string, conn_id bigint, received_at timestamp"
    )
    got = {r.frame_id: r.reason for r in rejected_frames(frames).collect()}
    assert got == {2: "bad_trade", 3: "not_json", 4: "no_data", 5: "no_type", 7: "bad_trade", 9: "bad_trade"}
    out = frames_to_topic(frames).collect()
    assert [(r.frame_id, r.pos, r.s, r.t, r.p, r.v, r.c) for r in out] == [(1, 0, "A:BC", 5, 1.5, 0.0, 0.0)]


def test_kind_counts_cover_every_frame(spark, sf_small):
    frames = spark.read.parquet(f"{sf_small}/feed_frames.parquet")
    total = sum(r.n_frames for r in frame_kind_counts(frames).collect())
    assert total == frames.select("frame_id").distinct().count()


# frames made up for this test: data of every other JSON type, and text after the object
ODD_FRAMES = [
    '{"type":"trade","data":"abc"}', '{"type":"trade","data":5}', '{"type":"trade","data":{"s":"A"}}', '{"type":"trade","data":null}',
    '{"type":"news","data":"abc"}', '{"type":"trade","data":[{"s":"A","t":1}]}] junk', '{"type":"trade","data":[{"s":"A","t":1}]},{"a":1}',
    '{"type":"trade","data":[{"s":"A","t":1}]}', "", None,
]


def test_odd_data_and_trailing_text_are_judged_not_fatal(spark):
    rows = [(i, None, f) for i, f in enumerate(ODD_FRAMES)]
    frames = spark.createDataFrame(rows, "frame_id long, received_at timestamp, frame string")
    got = {r.frame_id: r.reason for r in rejected_frames(frames).collect()}
    want = {i: expected_reason(f or "") for i, f in enumerate(ODD_FRAMES)}
    assert got == {k: v for k, v in want.items() if v}
    assert frame_kind_counts(frames).count() > 0
    assert frames_to_topic(frames).count() == 1


def test_each_frame_is_judged_once(spark):
    frames = spark.createDataFrame([], "frame_id long, received_at timestamp_ntz, frame string")
    for query in (frames_to_topic, frame_latency):
        plan = query(frames)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("forall(") == 1


def test_latency_moves_only_ids_and_times(spark):
    # made-up frames: one landed twice, the same text under another id, one without an arrival time, two without trades
    text = '{"type":"trade","data":[{"s":"A:B","t":1000,"p":1},{"s":"A:B","t":1000,"p":1},{"s":"A:B","t":-70000}]}'
    rows = [(1, 2, text), (1, 2, text), (2, 2, text), (3, None, text), (4, 2, None), (5, 2, "{")]
    frames = spark.createDataFrame(rows, "frame_id long, seconds long, frame string").selectExpr(
        "frame_id", "timestamp_ntz'1970-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, seconds) AS received_at", "frame"
    )
    found = frame_latency(frames)
    assert {(r.hour and r.hour.minute, *r[1:]) for r in found.collect()} == {(0, 6, 74_000 / 3, 72_000, 2), (None, 3, None, None, 0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any(f"$.{field}, DoubleType" in plan for field in "cpv")


def test_fields_of_every_json_type(spark):
    # made-up trades whose fields hold every JSON type, or lack one
    values = ["null", "true", "5", "5.5", "1e3", "99999999999999999999", '"5"', "[1]", '{"s":"A"}']
    trades = [{"s": '"A:B"', "t": "7"} | {field: value} for field in "cpvstx" for value in values] + [{"s": '"A:B"'}, {"t": "7"}]
    texts = ["{" + ",".join(f'"{k}":{v}' for k, v in trade.items()) + "}" for trade in trades] + values
    rows = [(i, None, f'{{"type":"trade","data":[{{"s":"C:D","t":1}},{text}]}}') for i, text in enumerate(texts)]
    frames = spark.createDataFrame(rows, "frame_id long, received_at timestamp, frame string")
    want = {i: expected_reason(frame) for i, _, frame in rows}
    assert {r.frame_id: r.reason for r in rejected_frames(frames).collect()} == {i: reason for i, reason in want.items() if reason}
    assert {(r.frame_id, r.pos, r.c, r.p, r.s, r.t, r.v) for r in frames_to_topic(frames).collect()} == {
        (i, pos, *(float(e.get(n) or 0) for n in "cp"), e["s"], e["t"], float(e.get("v") or 0))
        for i, _, frame in rows if not want[i] for pos, e in enumerate(json.loads(frame)["data"])
    }


def test_large_frames_reach_the_table_whole(spark, tmp_path):
    from tidelake.streaming.pipelines import read_stream, start_frames_to_topic
    from tidelake.streaming.tables import start_trade_ingest
    from tidelake.workspace import fresh_name

    # a made-up frame with more trades than 16 bits count, and the frame after it
    frame = lambda n: json.dumps({"type": "trade", "data": [{"s": "A:B", "t": i, "p": 1, "v": 1} for i in range(n)]})
    rows = [(1, frame(70_000)), (2, frame(10))]
    frames = spark.createDataFrame(rows, "frame_id long, frame string").selectExpr("frame_id", "timestamp_ntz'2026-03-02 00:00:00' received_at", "0L conn_id", "frame")
    frames.write.parquet(f"{tmp_path}/frames")
    start_frames_to_topic(spark, f"{tmp_path}/frames", f"{tmp_path}/topic", f"{tmp_path}/bad", f"{tmp_path}/c1")
    table = f"lake.{fresh_name('trades')}"
    start_trade_ingest(read_stream(spark, f"{tmp_path}/topic"), table, f"{tmp_path}/c2", location=f"{tmp_path}/table")
    assert spark.table(table).count() == 70_010
