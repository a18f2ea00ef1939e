"""Ingest into a typed catalog table: creation, restarts, errors, and what a broker is asked for."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from tidelake.functions.trades import trade_schema
from tidelake.operators.trades import typed_trades
from tidelake.plans.catalog import ensure_table
from tidelake.sources import topics
from tidelake.streaming.tables import start_trade_ingest, trade_table
from tidelake.workspace import fresh_name


@pytest.fixture
def table(spark):
    name = f"{fresh_name('lake')}.trades"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def landed(spark, path):
    return topics.read_topic(spark, path, streaming=True)


def test_new_records_only_after_a_restart(spark, sf_small, tmp_path, table):
    records = spark.read.parquet(f"{sf_small}/topic_records.parquet")
    landing, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/checkpoint"
    parts = [records.where(f"offset % 2 = {k}") for k in (0, 1)]
    for n, part in enumerate(parts, 1):
        part.coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            start_trade_ingest(landed(spark, landing), table, checkpoint)
            expected = typed_trades(parts[0] if n == 1 else records)
            assert Counter(trade_table(spark, table).collect()) == Counter(expected.collect())
    assert trade_table(spark, table).schema == trade_schema()
    assert spark.sql(f"SELECT count(*) FROM {table}").first()[0] == expected.count()


def test_errors_of_the_catalog_are_raised(spark, table):
    with pytest.raises(AnalysisException):
        ensure_table(spark, f"no_such_catalog.{table}", trade_schema())
    ensure_table(spark, table, T.StructType([T.StructField("odd `name`", T.LongType())]))
    with pytest.raises(ValueError, match="other columns"):
        ensure_table(spark, table, trade_schema())


def test_broker_options():
    # no broker runs here: these are the options that Spark's Kafka connector documents
    assert topics.reading_options("a:1,b:2", ["x", "y"], most=100) == {
        "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "x,y", "startingOffsets": "earliest", "maxOffsetsPerTrigger": "100",
    }
    assert topics.reading_options("a:1", ["x"], "latest")["startingOffsets"] == "latest"
    assert topics.writing_options("a:1")["kafka.acks"] == "all"
