"""Balances reconciled with the fills that should explain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.operators.ordering import with_last_before
from tidelake.operators.trades import floor_to
from tidelake.plans.accounts import MONEY, QUANTITY, amount
from tidelake.plans.bars import DAY_MS
from tidelake.plans.connect import reported

KEYS = ["account_id", "ccy"]


def reported_balances(records: DataFrame) -> DataFrame:
    """Complete balances, one per account, currency and time: that of the greatest partition and offset."""
    complete = reported(records).dropna().withColumn("balance", F.col("balance").cast("string").try_cast(QUANTITY))
    return complete.groupBy(*KEYS, "as_of").agg(F.max_by("balance", F.struct("partition", "offset")).alias("balance"))


def fill_cash(fills: DataFrame, balances: DataFrame) -> DataFrame:
    """What each fill adds to the account's balance in the currency that its symbol ends in, fee taken off."""
    side = F.lower("side")
    traded = fills.where(side.isin("buy", "sell")).dropna(subset=["account_id", "symbol", "qty", "price", "filled_at"])
    held = balances.groupBy("account_id").agg(F.collect_set("ccy").alias("ccys"))
    paid_in = F.explode(F.filter("ccys", lambda ccy: F.col("symbol").endswith(ccy))).alias("ccy")
    value = amount(F.col("qty")) * amount(F.col("price"))
    cash = F.when(side == "sell", value).otherwise(-value) - F.coalesce(amount(F.col("fee")), F.lit(0).cast("decimal(18,8)"))
    return traded.join(held, "account_id").select("account_id", paid_in, F.col("filled_at").alias("at"), cash.alias("cash"))


def balance_breaks(records: DataFrame, fills: DataFrame) -> DataFrame:
    """How much of each change of a balance the account's fills since the balance before explain.

    Every fill belongs to the first balance at or after it. That one is looked for within the fill's day, then among the
    first balances of later days, so a busy account spans as many tasks as it has days.
    """
    balances = reported_balances(records)
    points = fill_cash(fills, balances).unionByName(
        balances.select(*KEYS, F.col("as_of").alias("at"), F.col("as_of"), "balance"), allowMissingColumns=True
    )
    points = points.withColumn("day", F.coalesce(floor_to(F.col("at"), DAY_MS), "at"))

    def first_from(place: Column | str, window: Window, start: int) -> Column:
        return F.first(place, ignorenulls=True).over(window.rowsBetween(start, Window.unboundedFollowing))

    # a fill at the very time of a balance comes before it
    in_day = Window.partitionBy(*KEYS, "day").orderBy("at", F.asc_nulls_first("as_of"))
    days = points.groupBy(*KEYS, "day").agg(F.min("as_of").alias("first"))
    days = days.select(*KEYS, "day", first_from("first", Window.partitionBy(*KEYS).orderBy("day"), 1).alias("later"))
    owned = points.withColumn("inside", first_from("as_of", in_day, 0)).join(days, [*KEYS, "day"])
    summed = owned.groupBy(*KEYS, F.coalesce("inside", "later").alias("as_of")).agg(
        F.max("balance").alias("balance"), F.count("cash").alias("n_fills"),
        F.coalesce(F.sum("cash"), F.lit(0)).cast(QUANTITY).alias("fill_cash"),
    ).where("as_of is not null")
    paired = with_last_before(summed, KEYS, "as_of", DAY_MS, F.struct("as_of", "balance"), "prev").where("prev is not null")
    unexplained = F.col("balance") - F.col("prev.balance") - F.col("fill_cash")
    return paired.select(
        *KEYS, "as_of", F.col("balance").cast(MONEY).alias("balance"), F.col("prev.as_of").alias("prev_as_of"),
        F.col("prev.balance").cast(MONEY).alias("prev_balance"), "n_fills", F.col("fill_cash").cast(MONEY).alias("fill_cash"),
        unexplained.cast(MONEY).alias("unexplained"),
    )
