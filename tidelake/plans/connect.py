"""Queries over the typed JSON topics: landed tables, balances, fills and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.columns import instant
from tidelake.operators.changes import POSITION_COLUMNS
from tidelake.operators.connect import land_topic, read_envelopes, wrap_rows
from tidelake.operators.trades import floor_to
from tidelake.plans.bars import DAY_MS, MINUTE_MS

#: Columns of the landed topics, which hold even where no record declares them.
FILLS = (
    T.StructType().add("fill_id", "long").add("order_ref", "string").add("account_id", "long").add("symbol", "string").add("side", "string")
    .add("qty", "double").add("price", "double").add("fee", "double").add("filled_at", "long").add("venue", "string")
)
BALANCES = T.StructType().add("account_id", "long").add("ccy", "string").add("balance", "double").add("as_of", "long")
ROUTES = {"ops.fills": "fills", "ops.balances": "balances"}


def fills_table(records: DataFrame) -> DataFrame:
    """The fills table: every readable ops.fills record once, venue null before it existed."""
    return with_columns_of(land_topic(records, "ops.fills"), FILLS)


def with_columns_of(landed: DataFrame, schema: T.StructType, *keep: str) -> DataFrame:
    """``landed`` with the columns of ``schema``, null where it lacks them, after those in ``keep``."""
    return landed.select(*keep, *(
        (F.col(f.name) if f.name in landed.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema
    ))


def reported(records: DataFrame) -> DataFrame:
    """Every readable record of the balances topic once, with its place in the topic."""
    return with_columns_of(land_topic(records, "ops.balances"), BALANCES, "partition", "offset")


def latest_balances(balances: DataFrame) -> DataFrame:
    """The row of greatest as_of, then (partition, offset), per account and currency."""
    order = F.struct("as_of", "partition", "offset")
    latest = balances.groupBy("account_id", "ccy").agg(F.max_by(F.struct("balance", "as_of", "partition", "offset"), order).alias("w"))
    return latest.select("account_id", "ccy", "w.*")


def current_balances(records: DataFrame) -> DataFrame:
    """Latest balance per account and currency."""
    return latest_balances(reported(records)).drop("partition", "offset")


def connect_schema_versions(records: DataFrame) -> DataFrame:
    """Distinct value schemas per topic with their record counts and first and last use."""
    envelopes = read_envelopes(records)
    names = F.array_join(F.transform("fields", lambda f: f["field"]), ",")
    return envelopes.groupBy("topic", names.alias("schema_fields")).agg(
        F.count(F.lit(1)).alias("n_records"),
        instant(F.min("timestamp")).alias("first_ts"),
        instant(F.max("timestamp")).alias("last_ts"),
    )


def account_daily_fills(fills: DataFrame) -> DataFrame:
    side = F.lower(F.col("side"))
    return fills.groupBy("account_id", floor_to(F.col("filled_at"), DAY_MS).alias("day_ms")).agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.coalesce(F.sum(F.when(side == "buy", F.col("qty"))), F.lit(0.0)).alias("buy_qty"),
        F.coalesce(F.sum(F.when(side == "sell", F.col("qty"))), F.lit(0.0)).alias("sell_qty"),
        F.coalesce(F.sum(F.col("qty") * F.col("price")), F.lit(0.0)).alias("notional"),
        F.coalesce(F.sum("fee"), F.lit(0.0)).alias("fees"),
    )


def with_market_vwap(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Fills with the market's volume-weighted price ``vwap`` in the minute and symbol of each."""
    vwap = (
        trades.where(F.col("v") > 0)
        .groupBy("s", floor_to(F.col("t"), MINUTE_MS).alias("minute_ms"))
        .agg(F.sum(F.col("p") * F.col("v")).alias("pv"), F.sum("v").alias("vol"))
        .select("s", "minute_ms", (F.col("pv").cast("double") / F.col("vol").cast("double")).alias("vwap"))
    )
    keyed = fills.withColumn("minute_ms", floor_to(F.col("filled_at"), MINUTE_MS))
    return keyed.join(vwap.withColumnRenamed("s", "symbol"), ["symbol", "minute_ms"], "left")


def fill_slippage(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Each fill's price against the market VWAP of its symbol and minute, in basis points."""
    joined = with_market_vwap(fills.select("fill_id", "symbol", "side", "price", "filled_at"), trades)
    bps = (F.col("price") / F.col("vwap") - 1) * 10_000
    return joined.select(
        "fill_id", "symbol", "side", "price", "vwap",
        F.when(F.lower(F.col("side")) == "sell", -bps).otherwise(bps).alias("slippage_bps"),
    )


def wrap_connect(position_rows: DataFrame) -> DataFrame:
    """Positions as self-describing JSON key and value records."""
    rows = position_rows.select(*POSITION_COLUMNS)
    return wrap_rows(rows, ["position_id"], "lake.public.positions", optional={"avg_price"})
