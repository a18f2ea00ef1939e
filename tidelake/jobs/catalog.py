"""Jobs exposing the lake tables to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs import table
from tidelake.jobs.streams import ingested
from tidelake.plans import catalog as plan
from tidelake.plans.changes import apply_changes
from tidelake.plans.sheets import refresh_sheet, tiers_sheet
from tidelake.workspace import fresh_name

#: What the default statement reads: trades, the symbol-tier sheet and the current positions.
DESK_ACTIVITY_SQL = """
SELECT tiers.desk, COUNT(*) AS n_trades, MAX(trades.n_open) AS most_open
FROM (
  SELECT t.s, COALESCE(p.n_open, 0) AS n_open
  FROM trades t
  LEFT JOIN (SELECT symbol, COUNT(*) AS n_open FROM positions WHERE status = 'open' GROUP BY symbol) p ON p.symbol = t.s
) trades
JOIN tiers ON tiers.s = trades.s
GROUP BY tiers.desk
"""


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic files read by path and format with the topic schema."""
    return plan.scan_files(spark, f"{folder.rstrip('/')}/topic_records.parquet", "parquet", plan.TOPIC_RECORDS_SCHEMA)


def attach_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Ingest the trade topic, then attach the trade table by location under another catalog name."""
    location = plan.location_of(spark, ingested(spark, folder))
    return plan.attach_table(spark, name or f"lake.{fresh_name('attached')}", location)


def attach_lake(spark: SparkSession, folder: str) -> None:
    """Name the lake's tables for this session's SQL: ``trades``, ``tiers`` and ``positions``.

    Sheet and positions are the current ones, computed when a statement reads them.
    """
    spark.table(ingested(spark, folder)).createOrReplaceTempView("trades")
    exports = table(spark, folder, "sheet_exports")
    refresh_sheet(exports, tiers_sheet(exports)).createOrReplaceTempView("tiers")
    apply_changes(table(spark, folder, "position_rows"), table(spark, folder, "change_events")).createOrReplaceTempView("positions")


def run_sql(spark: SparkSession, folder: str, statement: str = DESK_ACTIVITY_SQL) -> DataFrame:
    """Run SQL over the lake's tables; by default trades and open positions per desk."""
    attach_lake(spark, folder)
    return plan.run_sql(spark, statement)
