"""Sheet loads and the queries that use the symbol-tier sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.columns import instant
from tidelake.plans.catalog import quoted
from tidelake.operators.trades import FIRST_MS, LAST_MS, floor_to
from tidelake.operators.sheets import (
    export_rows,
    file_problem,
    header_of,
    judge_exports,
    split_exports,
)

TIER_COLUMNS = ["s", "tier", "desk", "lot_size", "notes"]
DAY_MS = 86_400_000
MINUTE_MS = 60_000


class SheetRejected(ValueError):
    """A sheet export that fails validation; nothing was written."""


def sheet_load_history(exports: DataFrame) -> DataFrame:
    """Per export: accepted or not, the first failed check, and its record count."""
    return judge_exports(exports).select(
        "export_id", "sheet_id", instant(F.col("exported_at")).alias("exported_at"),
        "accepted", "reason", "n_rows",
    )


def _tier_candidates(exports: DataFrame) -> DataFrame:
    return judge_exports(exports).where(
        F.col("accepted")
        & F.array_contains("table_columns", "s")
        & F.array_contains("table_columns", "tier")
    ).select("sheet_id", "export_id", "exported_at", "table_columns")


def _pick_tiers_sheet(candidates: DataFrame) -> str | None:
    exact = F.array_sort("table_columns") == F.array_sort(F.array(*map(F.lit, TIER_COLUMNS)))
    row = (
        candidates.groupBy("sheet_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(exact).alias("exact"))
        .orderBy(F.col("exact").desc(), F.col("n").desc(), "sheet_id")
        .first()
    )
    return row["sheet_id"] if row else None


def tiers_sheet(exports: DataFrame) -> str | None:
    """The symbol-tier sheet: one whose table has exactly the tier columns if
    any does, then the most accepted exports, then the smallest sheet id."""
    return _pick_tiers_sheet(_tier_candidates(exports))


def newest_tier_exports(exports: DataFrame, n: int) -> list[int]:
    """The ids of the ``n`` newest accepted exports of the symbol-tier sheet.

    The exports are judged once; the small verdict table is cached for the
    two lookups.
    """
    candidates = _tier_candidates(exports).persist()
    try:
        sheet = _pick_tiers_sheet(candidates)
        if sheet is None:
            return []
        newest = (
            candidates.where(F.col("sheet_id") == sheet)
            .orderBy(F.col("exported_at").desc(), F.col("export_id").desc())
            .limit(n)
        )
        return [r["export_id"] for r in newest.select("export_id").collect()]
    finally:
        candidates.unpersist()


def _accepted(exports: DataFrame, sheet_id: str) -> tuple[DataFrame, list[str] | None]:
    judged = judge_exports(exports.where(F.col("sheet_id") == sheet_id))
    return judged.where(F.col("accepted")), header_of(judged, sheet_id)


def _empty(spark: SparkSession, columns: list[str]) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{quoted(c)} string" for c in columns) or "s string")


def refresh_sheet(exports: DataFrame, sheet_id: str) -> DataFrame:
    """The sheet's table after refreshing it, in overwrite mode, export by export.

    Overwrite leaves only the newest accepted export, so that export's rows,
    under the columns the first accepted export fixed, are the table.
    """
    accepted, columns = _accepted(exports, sheet_id)
    if columns is None:
        return _empty(exports.sparkSession, TIER_COLUMNS)
    return export_rows(_newest(accepted), columns)


def _newest(accepted: DataFrame) -> DataFrame:
    newest = accepted.agg(
        F.max_by("export_id", F.struct("exported_at", "export_id")).alias("export_id")
    )
    return accepted.join(newest, "export_id", "left_semi")


def sheet_with(exports: DataFrame, *columns: str) -> str | None:
    """The smallest id of a sheet whose table has all these columns."""
    accepted = judge_exports(exports).where("accepted")
    for name in columns:
        accepted = accepted.where(F.array_contains("table_columns", name))
    return accepted.agg(F.min("sheet_id")).first()[0]


def newest_rows(exports: DataFrame, sheet_id: str | None, *columns: str) -> DataFrame:
    """The rows of the sheet's newest accepted export, numbered by ``row_no``; none without a sheet."""
    accepted = judge_exports(exports.where(F.col("sheet_id") == F.lit(sheet_id))).where("accepted")
    return export_rows(_newest(accepted), list(columns), row_no=True)


def refresh_sheet_append(exports: DataFrame, sheet_id: str) -> DataFrame:
    """The sheet's table after refreshing it in append mode: every accepted export's rows."""
    accepted, columns = _accepted(exports, sheet_id)
    if columns is None:
        return _empty(exports.sparkSession, TIER_COLUMNS)
    return export_rows(accepted, columns)


def sheet_changes(exports: DataFrame, export_a: int, export_b: int) -> DataFrame:
    """Rows kept, added and removed between two exports, as multisets of tier rows."""
    split = split_exports(exports.where(F.col("export_id").isin(export_a, export_b)))
    rows = export_rows(split, TIER_COLUMNS, keep=("export_id",))
    counts = rows.groupBy(*TIER_COLUMNS).agg(
        F.count(F.when(F.col("export_id") == export_a, 1)).alias("na"),
        F.count(F.when(F.col("export_id") == export_b, 1)).alias("nb"),
    )
    status = F.explode(
        F.array(
            F.struct(F.lit("kept").alias("status"), F.least("na", "nb").alias("n")),
            F.struct(F.lit("added").alias("status"), (F.col("nb") - F.col("na")).alias("n")),
            F.struct(F.lit("removed").alias("status"), (F.col("na") - F.col("nb")).alias("n")),
        )
    ).alias("x")
    out = counts.select(*TIER_COLUMNS, status)
    return out.where(F.col("x.n") > 0).select(
        F.col("x.status").alias("status"), *TIER_COLUMNS, F.col("x.n").alias("n")
    )


def tier_trades(trades: DataFrame, tiers: DataFrame) -> DataFrame:
    """Trades with the tier and desk of their symbol, exact text match."""
    return trades.join(tiers.select("s", "tier", "desk"), "s").select(
        "s", "t", "p", "v", "tier", "desk"
    )


def unlisted_symbols(trades: DataFrame, tiers: DataFrame) -> DataFrame:
    """Traded symbols the tier table does not list."""
    per_symbol = trades.groupBy("s").agg(
        F.count(F.lit(1)).alias("n_trades"), F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )
    return per_symbol.join(tiers.select("s"), "s", "left_anti")


def with_export_in_force(trades: DataFrame, accepted: DataFrame) -> DataFrame:
    """``trades`` with ``export_id``: the newest of the ``accepted`` exports at or before ``t``.

    Each minute that has trades or exports is one row holding its own exports and the newest
    one before it, so a trade meets its export by an equality join on the minute. The newest
    earlier export is found within a day, then over one row per day.
    """
    at = F.col("at")
    # an export counts from the first whole millisecond that isn't before it
    from_ms = F.unix_millis(at) + (F.unix_micros(at) % 1000 != 0).cast("long")
    exports = accepted.select(instant(F.col("exported_at")).alias("at"), "export_id").withColumn("from_ms", from_ms)
    loaded = exports.groupBy(floor_to(F.col("from_ms"), MINUTE_MS).alias("minute")).agg(
        F.sort_array(F.collect_list(F.struct("at", "export_id", "from_ms")), asc=False).alias("inside")
    )
    in_years = F.greatest(F.least(F.col("t"), F.lit(LAST_MS)), F.lit(FIRST_MS))
    keyed = trades.withColumn("minute", floor_to(in_years, MINUTE_MS))
    minutes = keyed.select("minute").distinct().join(loaded, "minute", "full").select(
        "minute", floor_to(F.col("minute"), DAY_MS).alias("day"), "inside", F.get("inside", F.lit(0)).alias("newest")
    )

    def before(window):
        return F.last("newest", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    days = minutes.groupBy("day").agg(F.max("newest").alias("newest"))
    days = days.select("day", before(Window.orderBy("day")).alias("day_before"))
    minutes = minutes.withColumn("before", before(Window.partitionBy("day").orderBy("minute"))).join(days, "day")
    started = F.filter("inside", lambda export: export["from_ms"] <= F.col("t"))
    current = F.coalesce(F.get(started, F.lit(0)), F.col("before"), F.col("day_before"))
    return keyed.join(minutes, "minute").select(*trades.columns, current["export_id"].alias("export_id"))


def asof_tier_trades(trades: DataFrame, exports: DataFrame, sheet_id: str) -> DataFrame:
    """Each trade with the tier of the sheet export in force at its trade time.

    The tier comes from the first record of the trade's symbol in that export.
    """
    accepted, columns = _accepted(exports, sheet_id)
    trades_t = trades.select("s", "t", "p")
    if columns is None or "s" not in columns:
        return trades_t.select("s", "t", "p", F.lit(None).cast("bigint").alias("export_id"),
                               F.lit(None).cast("string").alias("tier"))
    matched = with_export_in_force(trades_t, accepted)
    tier_col = "tier" if "tier" in columns else None
    rows = export_rows(accepted, ["s"] + ([tier_col] if tier_col else []), keep=("export_id",),
                       row_no=True)
    first = rows.groupBy("export_id", "s").agg(
        F.min_by(F.col(tier_col) if tier_col else F.lit(None).cast("string"), F.col("row_no")).alias("tier")
    )
    return matched.join(first, ["export_id", "s"], "left").select("s", "t", "p", "export_id", "tier")


def load_sheet(spark: SparkSession, exports: DataFrame, export_id: int, table: str,
               append: bool = False) -> DataFrame:
    """Load one export into the all-text catalog table ``table``.

    The whole file is validated before anything is written. A missing table is
    created from the header, one VARCHAR(255) column per name; an existing one
    takes the file's columns by name (its other columns null) and rejects a
    file that names a column it lacks. Raises ``SheetRejected`` with the
    reason when the file is rejected.
    """
    split = split_exports(exports.where(F.col("export_id") == export_id))
    verdict = split.select("header", file_problem(F.col("header"), F.col("data")).alias("problem")).first()
    if verdict is None:
        raise SheetRejected(f"export {export_id}: not found")
    if verdict["problem"]:
        raise SheetRejected(f"export {export_id}: {verdict['problem']}")
    header = list(verdict["header"])
    if spark.catalog.tableExists(table):
        columns = [f.name for f in spark.table(table).schema.fields]
        if any(h not in columns for h in header):
            raise SheetRejected(f"export {export_id}: unknown_column")
    else:
        cols = ", ".join(f"{quoted(h)} VARCHAR(255)" for h in header)
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet")
        columns = header
    rows = export_rows(split, columns)
    rows.write.insertInto(table, overwrite=not append)
    return spark.table(table)


def tier_history(exports: DataFrame) -> DataFrame:
    """When each symbol of every tiers sheet had which tier and desk, from the sheet's repeated full exports.

    A period is a run of consecutive accepted exports that list the symbol with the same tier and desk. In a run, an
    export's number less the symbol's own count of exports in that state stays the same, which names the run.
    """
    accepted = judge_exports(exports).where("accepted")
    for name in ("s", "tier", "desk"):
        accepted = accepted.where(F.array_contains("table_columns", name))
    order = Window.partitionBy("sheet_id").orderBy("exported_at", "export_id")
    numbers = accepted.select(
        "export_id", "sheet_id", instant(F.col("exported_at")).alias("valid_from"), F.row_number().over(order).alias("no"),
        F.lead(instant(F.col("exported_at"))).over(order).alias("valid_to"),
    )
    rows = export_rows(accepted, ["s", "tier", "desk"], keep=("export_id",), row_no=True).where("s is not null")
    states = rows.groupBy("export_id", "s").agg(F.min(F.struct("row_no", "tier", "desk")).alias("state"))
    states = states.select("export_id", "s", "state.tier", "state.desk").join(numbers, "export_id")
    same = ["sheet_id", "s", "tier", "desk"]
    runs = states.withColumn("run", F.col("no") - F.row_number().over(Window.partitionBy(*same).orderBy("no")))
    return runs.groupBy(*same, "run").agg(
        F.min_by("export_id", "no").alias("first_export_id"), F.min_by("valid_from", "no").alias("valid_from"),
        F.max(F.struct("no", "valid_to"))["valid_to"].alias("valid_to"), F.count("*").alias("n_exports"),
    ).select("sheet_id", "s", "first_export_id", "tier", "desk", "valid_from", "valid_to", "n_exports")
