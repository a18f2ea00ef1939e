"""Streaming jobs end equal to their batch counterparts, also across restarts."""

import tempfile
from collections import Counter

import pytest

from tidelake.operators.trades import clean_trades
from tidelake.plans.bars import minute_bars
from tidelake.streaming import pipelines as run


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidelake-stream-")


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_streaming_bars_equal_batch(spark, sf_mid, scratch):
    run.start_minute_bars(spark, sf_mid, f"{scratch}/b", f"{scratch}/c", file_glob="topic_records.parquet")
    records = spark.read.parquet(f"{sf_mid}/topic_records.parquet")
    got = spark.read.parquet(f"{scratch}/b")
    assert _rows(got) == _rows(minute_bars(clean_trades(records)).select(*got.columns))


def test_dedupe_stream(spark, sf_small, scratch):
    run.start_dedupe(spark, sf_small, f"{scratch}/d", f"{scratch}/c", file_glob="topic_records.parquet")
    records = spark.read.parquet(f"{sf_small}/topic_records.parquet")
    got = spark.read.parquet(f"{scratch}/d")
    assert _rows(got) == _rows(records.dropDuplicates(["topic", "partition", "offset"]).select(*got.columns))


def test_balances_over_batches_and_restarts(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from tidelake.plans.connect import current_balances

    records = spark.read.parquet(f"{data_root}/odd/connect_records.parquet")
    parts = [records.where(F.col("offset") % 3 == k) for k in (2, 1, 0)]  # later balances land first
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    run.start_balance_upsert(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/c", max_files_per_trigger=1)
    parts[2].coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    run.start_balance_upsert(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/c", max_files_per_trigger=1)
    got, expected = run.read_current_version(spark, f"{scratch}/t"), current_balances(records)
    assert _rows(got.select(*expected.columns)) == _rows(expected) and not expected.isEmpty()
