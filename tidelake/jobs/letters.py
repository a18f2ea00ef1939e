"""Jobs that sort unreadable and old records out of the landed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs import table
from tidelake.plans import letters as plan
from tidelake.workspace import fresh_name, new_location


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of unreadable records to the catalog and return it."""
    names = (plan.TRADES, plan.CHANGES, plan.CONNECT)
    found = fresh_name("dead_letters")
    plan.dead_letters(**{name: table(spark, folder, name) for name in names}).write.saveAsTable(found)
    return spark.table(found)


def migrate_legacy_topic(spark: SparkSession, folder: str, topic: str = "mkt.trades.migrated") -> DataFrame:
    """Publish the old topic's trades in the new form, set the other records apart, and return the trades."""
    home = new_location(spark, "migrate_legacy_topic")
    plan.old_trades(table(spark, folder, "topic_records")).write.parquet(f"{home}/judged")
    old = spark.read.parquet(f"{home}/judged")
    plan.migrated_records(old, topic).write.parquet(f"{home}/topic")
    old.where("s is null").select("partition", "offset", "key", "value", "timestamp").write.parquet(f"{home}/quarantine")
    return old.where("s is not null").selectExpr("partition", "offset", "encode(s, 'UTF-8') AS key", "c", "p", "s", "t", "v")
