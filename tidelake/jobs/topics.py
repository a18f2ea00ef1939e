"""Jobs auditing the landed trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs import table
from tidelake.plans import topics as plan


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "topic_records")


def parity_trades(spark: SparkSession, folder: str) -> DataFrame:
    return plan.parity_trades(_records(spark, folder))


def topic_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return plan.topic_redeliveries(_records(spark, folder))


def duplicate_trades(spark: SparkSession, folder: str) -> DataFrame:
    return plan.duplicate_trades(_records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return plan.offset_gaps(_records(spark, folder))


def late_trades(spark: SparkSession, folder: str) -> DataFrame:
    return plan.late_trades(_records(spark, folder))


def topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return plan.topic_throughput(_records(spark, folder))


def ingest_quality(spark: SparkSession, folder: str) -> DataFrame:
    return plan.ingest_quality(_records(spark, folder))
