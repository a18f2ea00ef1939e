"""Repair of a trade table that no longer holds what its topic does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.trades import TRADE_FIELDS, trade_schema
from tidelake.operators.trades import typed_trades
from tidelake.workspace import new_location


def widened(table: DataFrame) -> DataFrame:
    """Trades with the number types of an undamaged table."""
    return table.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in trade_schema()))


def content_differences(table: DataFrame, right: DataFrame) -> DataFrame:
    """Trades that the two tables hold in different numbers: ``n_table`` and ``n_topic`` copies; nulls are equal."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = table.select("*", one.alias("n_table"), none.alias("n_topic")).unionByName(right.select("*", none.alias("n_table"), one.alias("n_topic")))
    counts = both.groupBy(*TRADE_FIELDS).agg(F.sum("n_table").alias("n_table"), F.sum("n_topic").alias("n_topic"))
    return counts.where("n_table <> n_topic")


def repair_trade_table(table: DataFrame, records: DataFrame, repaired: str) -> DataFrame:
    """Write ``table`` to the catalog as ``repaired``, holding exactly the trades of the topic's ``records``.

    Returns what was wrong. A table without differences holds the topic's trades, copies included, so these
    are written once and then compared with ``table``. A second repair finds no difference.
    """
    spark = table.sparkSession
    typed_trades(records).write.saveAsTable(repaired)
    path = new_location(spark, "trade_differences")
    content_differences(widened(table), spark.table(repaired)).write.parquet(path)
    return spark.read.parquet(path)
