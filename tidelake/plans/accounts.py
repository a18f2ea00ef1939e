"""What accounts hold and earn: profits on fills and positions, ranked fills, and one table of all accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.operators.changes import position_changes, positions_base
from tidelake.operators.ordering import numbered
from tidelake.operators.trades import floor_to, time_price_key
from tidelake.plans.bars import DAY_MS, MINUTE_MS
from tidelake.plans.connect import with_market_vwap

MONEY = T.DecimalType(38, 8)
AMOUNT = T.DecimalType(18, 8)
# sums of amounts: narrower than MONEY, so that a difference of two keeps all 8 places
QUANTITY = T.DecimalType(30, 8)
BEFORE_ALL = -(2**63)


def amount(value: Column) -> Column:
    """A double as the decimal it prints as, with 8 places; null from 10^10 on."""
    return value.cast("string").try_cast(AMOUNT)


# -- profit on fills -----------------------------------------------------------


def realized_pnl(fills: DataFrame) -> DataFrame:
    """Profit on what each account has bought and sold, and what stays open, first in, first out.

    The n-th unit bought is matched with the n-th unit sold until one side runs out. The profit is then
    what the first M units sold have brought, less what the first M units bought have cost, M being the
    smaller side's quantity. Whole minutes lie before or after unit M, except one on each side: only
    that minute's fills are put in order, so an account with most fills spans many tasks.
    """
    side = F.lower("side")
    counted = fills.select(
        "account_id", "symbol", side.alias("side"), "fill_id", "filled_at", amount(F.col("qty")).alias("qty"), amount(F.col("price")).alias("price"),
        F.coalesce(floor_to(F.col("filled_at"), MINUTE_MS), "filled_at").alias("minute"),
    ).where(side.isin("buy", "sell") & (F.col("qty") > 0)).dropna(subset=["account_id", "symbol", "price", "filled_at"])
    keys = ["account_id", "symbol"]
    minutes = counted.groupBy(*keys, "side", "minute").agg(F.sum("qty").cast(QUANTITY).alias("qty"), F.sum(F.col("qty") * F.col("price")).alias("value"))
    totals = minutes.groupBy(*keys).agg(*(F.coalesce(F.sum(F.when(F.col("side") == s, F.col("qty"))), F.lit(0)).cast(QUANTITY).alias(s) for s in ("buy", "sell")))
    matched = F.least("buy", "sell")

    def until(df: DataFrame, group: Window) -> DataFrame:
        end = F.sum("qty").over(group.rowsBetween(Window.unboundedPreceding, 0)).cast(QUANTITY)
        return df.withColumn("end", end).withColumn("start", (F.col("end") - F.col("qty")).cast(QUANTITY))

    minutes = until(minutes, Window.partitionBy(*keys, "side").orderBy("minute")).join(totals.withColumn("matched", matched), keys)
    inside, outside = F.col("end") <= F.col("matched"), F.col("start") >= F.col("matched")
    whole = minutes.select(*keys, "side", F.when(inside, F.col("value")).alias("closed"), F.when(~inside & outside, F.col("value")).alias("open"))

    last = minutes.where(~inside & ~outside).select(*keys, "side", "minute", F.col("start").alias("before"), "matched")
    order = Window.partitionBy(*keys, "side").orderBy("filled_at", F.asc_nulls_last("fill_id"), "price")
    parts = until(counted.join(last, [*keys, "side", "minute"]), order)
    left = F.greatest(F.lit(0), F.least("qty", F.col("matched") - F.col("before") - F.col("start"))).cast(AMOUNT)
    parts = parts.select(*keys, "side", (left * F.col("price")).alias("closed"), ((F.col("qty") - left).cast(AMOUNT) * F.col("price")).alias("open"))

    signed = F.when(F.col("side") == "sell", F.col("closed")).otherwise(-F.col("closed"))
    money = whole.unionByName(parts).groupBy(*keys).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in ((signed, "pnl"), (F.col("open"), "open"))))
    return totals.join(money, keys).select(
        *keys, matched.cast(MONEY).alias("matched_qty"), F.col("pnl").cast(MONEY).alias("realized_pnl"),
        (F.col("buy") - F.col("sell")).cast(MONEY).alias("open_qty"), F.col("open").cast(MONEY).alias("open_cost"),
    )


# -- profit on positions -------------------------------------------------------


def day_changes(position_rows: DataFrame, change_events: DataFrame) -> DataFrame:
    """Every state that a position had at the start of a day: ``from_day``, ``to_day`` (exclusive) and its row.

    A change counts from the day after it was made. Of a day's changes only the latest in the log matters, and only if
    no earlier day had a later one, so the log is folded once for all days.
    """
    changes = position_changes(change_events).where(F.col("source_ms").isNotNull())
    changes = changes.select("position_id", (floor_to(F.col("source_ms"), DAY_MS) + DAY_MS).alias("from_day"), "lsn", "op", F.col("after").alias("row"))
    base = positions_base(position_rows)
    base = base.select("position_id", F.lit(BEFORE_ALL).alias("from_day"), F.lit(-1).cast("long").alias("lsn"), F.lit("base").alias("op"), F.struct(*base.columns).alias("row"))
    days = changes.unionByName(base).groupBy("position_id", "from_day").agg(F.max("lsn").alias("lsn"), F.max_by(F.struct("op", "row"), "lsn").alias("w"))
    order = Window.partitionBy("position_id").orderBy("from_day")
    newest = F.max("lsn").over(order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("newest", newest).where(F.col("newest").isNull() | (F.col("lsn") > F.col("newest")))
    days = days.withColumn("to_day", F.lead("from_day").over(order))
    return days.where(F.col("w.op") != "d").select("from_day", "to_day", "w.row.*")


def daily_position_pnl(position_rows: DataFrame, change_events: DataFrame, trades: DataFrame) -> DataFrame:
    """Profit per account and day from price moves on the positions held when the day began.

    Positions of equal account and symbol are added up first. The days that hold a trade reach the driver, one
    number for each.
    """
    order = time_price_key(F.col("t"), F.col("p"))
    closes = trades.groupBy(F.col("s").alias("symbol"), floor_to(F.col("t"), DAY_MS).alias("day_ms")).agg(F.max_by("p", order).alias("p"))
    closes = closes.where(F.col("day_ms").isNotNull())
    days = sorted(r["day_ms"] for r in closes.select("day_ms").distinct().collect())
    moves = closes.withColumn("move", F.col("p") - F.lag("p").over(Window.partitionBy("symbol").orderBy("day_ms")))
    first = closes.groupBy("symbol").agg(F.min("day_ms").alias("first_day"))

    held = day_changes(position_rows, change_events).where(F.col("status") == "open")
    units = (F.coalesce("qty", F.lit(0).cast("decimal(24,8)")) * F.lit(10**8)).cast("decimal(38,0)")
    held = held.groupBy("account_id", "symbol", "from_day", "to_day").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("side") == "short", -units).otherwise(units)).alias("units")
    )
    within = lambda day: (day >= F.col("from_day")) & (F.col("to_day").isNull() | (day < F.col("to_day")))
    calendar = F.array(*map(F.lit, days)).cast("array<long>")
    spread = held.select("account_id", "symbol", "n", "units", F.explode(F.filter(calendar, within)).alias("day_ms"))
    # priced before the day began
    spread = spread.join(first, "symbol").where(F.col("day_ms") > F.col("first_day")).join(moves.drop("p"), ["symbol", "day_ms"], "left")
    yields = F.coalesce(F.col("units") * (F.col("move") * F.lit(10**8)).cast("decimal(20,0)"), F.lit(0)).cast("decimal(38,0)")
    summed = spread.groupBy("account_id", "day_ms").agg(F.sum("n").alias("n_positions"), F.sum(yields).alias("units"))
    # sixteen decimals to eight: round to whole units of 10^-8, then move the point
    whole = (F.round("units", -8) / F.lit(10**8).cast("decimal(9,0)")).cast("decimal(29,0)")
    return summed.select("account_id", "day_ms", "n_positions", (whole * F.lit("0.00000001").cast("decimal(8,8)")).cast(MONEY).alias("pnl"))


# -- fills and accounts --------------------------------------------------------


def fill_vwap_rank(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Each account's fills numbered by their distance from the market's price in their minute, farthest first."""
    priced = with_market_vwap(fills.select("account_id", "fill_id", "symbol", "price", "filled_at"), trades)
    distance = F.round(F.abs(F.col("price") / F.col("vwap") - 1) * 10_000, 6)
    priced = priced.select("account_id", "fill_id", "symbol", "price", "vwap", distance.alias("distance_bps"))
    near = numbered(priced.where("distance_bps is not null"), "account_id", [F.desc("distance_bps"), F.asc_nulls_last("fill_id")], "rank")
    return near.unionByName(priced.where("distance_bps is null").withColumn("rank", F.lit(None).cast("long")))


def account_overview(accounts: DataFrame, exposure: DataFrame, balances: DataFrame, fills: DataFrame) -> DataFrame:
    """One row per account found anywhere: its owner, open positions, balances and fills.

    Every source is brought to one row per account before they are joined.
    """
    money = balances.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct("ccy", "balance"))).alias("balances"))
    done = fills.groupBy("account_id").agg(F.count("*").alias("n_fills"), F.max("filled_at").alias("last_fill_at"))
    sources = [accounts.select("account_id", "owner_name", "tier"), exposure.select("account_id", "n_open", "net_value"), money, done]
    joined = reduce(lambda a, b: a.join(b, "account_id", "full"), (s.where("account_id is not null") for s in sources))
    none = F.array().cast(joined.schema["balances"].dataType)
    return joined.select(
        "account_id", "owner_name", "tier", F.coalesce("n_open", F.lit(0)).alias("n_open"), F.coalesce("net_value", F.lit(0)).cast(MONEY).alias("net_value"),
        F.coalesce("balances", none).alias("balances"), F.coalesce("n_fills", F.lit(0)).alias("n_fills"), "last_fill_at",
    )
