"""Sessions that end at their first bad frame, against a plain walk and in the publishing stream."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tidelake.plans.frames import feed_stops, frames_to_topic, rejected_frames
from tidelake.streaming.pipelines import start_frames_to_topic


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equal_to_a_plain_walk(spark, data_root, name):
    frames = spark.read.parquet(f"{data_root}/{name}/feed_frames.parquet")
    reasons = {r["frame_id"]: r["reason"] for r in rejected_frames(frames).collect()}
    sent = {r["frame_id"]: r["count"] for r in frames_to_topic(frames).groupBy("frame_id").count().collect()}
    sessions = {}
    for r in sorted(frames.select("conn_id", "received_at", "frame_id").distinct().collect(), key=lambda r: r[1:]):
        sessions.setdefault(r["conn_id"], []).append(r)
    found = {r["conn_id"]: r for r in feed_stops(frames).collect()}
    assert found.keys() == sessions.keys()
    for conn, rows in sessions.items():
        stop = next((i for i, r in enumerate(rows) if r["frame_id"] in reasons), None)
        n = [sent.get(r["frame_id"], 0) for r in rows]
        last = None if stop is None else rows[stop]
        expected = (conn, len(rows), last and last["frame_id"], last and last["received_at"], last and reasons[last["frame_id"]],
                    sum(n[:stop]), 0 if stop is None else sum(n[stop:]))
        assert tuple(found[conn]) == expected
    assert sum(r["n_sent"] + r["n_lost"] for r in found.values()) == sum(sent.values())


def test_publishing_fails_at_the_first_bad_frame(spark, tmp_path):
    # made-up frames: the second session sends broken JSON as its second frame
    def frame(k, conn, text):
        return k, datetime(2026, 3, 2) + timedelta(seconds=k), conn, text

    trade = lambda s: json.dumps({"type": "trade", "data": [{"s": s, "t": 1, "p": 2.0}]})
    rows = [frame(1, 1, trade("A")), frame(2, 2, trade("B")), frame(3, 2, "{"), frame(4, 2, trade("C")), frame(5, 1, trade("D"))]
    spark.createDataFrame(rows, "frame_id long, received_at timestamp_ntz, conn_id long, frame string").write.parquet(f"{tmp_path}/in")
    for _ in range(2):  # a restart meets the same frame and publishes nothing twice
        with pytest.raises(StreamingQueryException, match="session 2 sent a bad frame"):
            start_frames_to_topic(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/bad", f"{tmp_path}/c", on_error="fail")
        assert sorted(bytes(r["key"]) for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [b"A", b"B", b"D"]
    start_frames_to_topic(spark, f"{tmp_path}/in", f"{tmp_path}/some", f"{tmp_path}/bad2", f"{tmp_path}/c2", symbols=["C", "D"])
    assert sorted(bytes(r["key"]) for r in spark.read.parquet(f"{tmp_path}/some").collect()) == [b"C", b"D"]
