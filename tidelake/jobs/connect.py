"""Jobs over the typed JSON topics and the landed fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs import table
from tidelake.jobs.trades import trades
from tidelake.plans import connect as plan


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "connect_records")


def fills(spark: SparkSession, folder: str) -> DataFrame:
    return plan.fills_table(_records(spark, folder))


def current_balances(spark: SparkSession, folder: str) -> DataFrame:
    return plan.current_balances(_records(spark, folder))


def connect_schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    return plan.connect_schema_versions(_records(spark, folder))


def account_daily_fills(spark: SparkSession, folder: str) -> DataFrame:
    return plan.account_daily_fills(fills(spark, folder))


def fill_slippage(spark: SparkSession, folder: str) -> DataFrame:
    return plan.fill_slippage(fills(spark, folder), trades(spark, folder))


def wrap_connect(spark: SparkSession, folder: str) -> DataFrame:
    return plan.wrap_connect(table(spark, folder, "position_rows"))
