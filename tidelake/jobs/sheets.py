"""Jobs over landed sheet exports: loads, refreshes and the tier lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs import table
from tidelake.jobs.trades import trades
from tidelake.plans import sheets as plan
from tidelake.workspace import fresh_name


def _exports(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sheet_exports")


def _sheet(exports: DataFrame, sheet_id: str | None) -> str | None:
    return sheet_id if sheet_id is not None else plan.tiers_sheet(exports)


def sheet_load_history(spark: SparkSession, folder: str) -> DataFrame:
    return plan.sheet_load_history(_exports(spark, folder))


def refresh_sheet(spark: SparkSession, folder: str, sheet_id: str | None = None) -> DataFrame:
    """Overwrite-mode refresh of ``sheet_id`` (by default the symbol-tier sheet)."""
    exports = _exports(spark, folder)
    return plan.refresh_sheet(exports, _sheet(exports, sheet_id))


def refresh_sheet_append(spark: SparkSession, folder: str, sheet_id: str | None = None) -> DataFrame:
    """Append-mode refresh of ``sheet_id`` (by default the symbol-tier sheet)."""
    exports = _exports(spark, folder)
    return plan.refresh_sheet_append(exports, _sheet(exports, sheet_id))


def load_sheet(spark: SparkSession, folder: str, export_id: int | None = None,
               table_name: str | None = None, append: bool = False) -> DataFrame:
    """Load one export into a catalog table; by default the newest tiers export
    into a fresh table."""
    exports = _exports(spark, folder)
    if export_id is None:
        (export_id,) = plan.newest_tier_exports(exports, 1)
    return plan.load_sheet(spark, exports, export_id, table_name or fresh_name("sheet"), append)


def sheet_changes(spark: SparkSession, folder: str, export_a: int | None = None,
                  export_b: int | None = None) -> DataFrame:
    """Row changes between two tiers exports; by default the two newest accepted."""
    exports = _exports(spark, folder)
    if export_a is None or export_b is None:
        ids = plan.newest_tier_exports(exports, 2)
        export_b, export_a = ids[0], ids[-1]
    return plan.sheet_changes(exports, export_a, export_b)


def tier_trades(spark: SparkSession, folder: str, sheet_id: str | None = None) -> DataFrame:
    return plan.tier_trades(trades(spark, folder), refresh_sheet(spark, folder, sheet_id))


def unlisted_symbols(spark: SparkSession, folder: str, sheet_id: str | None = None) -> DataFrame:
    return plan.unlisted_symbols(trades(spark, folder), refresh_sheet(spark, folder, sheet_id))


def asof_tier_trades(spark: SparkSession, folder: str, sheet_id: str | None = None) -> DataFrame:
    exports = _exports(spark, folder)
    return plan.asof_tier_trades(trades(spark, folder), exports, _sheet(exports, sheet_id))


def tier_history(spark: SparkSession, folder: str) -> DataFrame:
    return plan.tier_history(_exports(spark, folder))
