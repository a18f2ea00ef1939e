"""Positions marked to market with the latest traded prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.operators.trades import exact_product_8

MARK = T.DecimalType(38, 8)


def position_marks(positions: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Open positions with the latest price of their symbol and their signed mark."""
    open_positions = positions.where(F.col("status") == "open")
    prices = last_prices.select(F.col("s").alias("symbol"), "last_p")
    joined = open_positions.join(prices, "symbol", "left")
    mark = exact_product_8(F.col("qty"), F.col("last_p"))
    signed = F.when(F.col("side") == "short", -mark).otherwise(mark)
    return joined.select(
        "position_id", "account_id", "symbol", "side", "qty", "last_p",
        F.when(F.col("last_p").isNotNull(), signed).cast(MARK).alias("mark"),
    )


def account_exposure(marks: DataFrame) -> DataFrame:
    """Long, short and net marked value per account with open positions."""
    zero = F.lit(0).cast(MARK)

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("mark"))), zero).cast(MARK)

    return marks.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.count(F.when(F.col("mark").isNull(), 1)).alias("n_unpriced"),
        total(F.col("mark") > 0).alias("long_value"),
        total(F.col("mark") < 0).alias("short_value"),
        total(F.col("mark").isNotNull()).alias("net_value"),
    )


def desk_limits(marks: DataFrame, symbols: DataFrame, traders: DataFrame) -> DataFrame:
    """Each desk's open positions at market prices against the summed limits of its traders.

    ``symbols`` (s, desk, row_no) gives a symbol's desk by its first row, ``traders`` has a desk and a limit in US dollars as
    text. Only positions in symbols priced in US dollars count towards the value; a limit that isn't a
    whole number counts as none. Positions without a desk and traders without one share a row.
    """
    valued = F.col("mark").isNotNull() & F.col("symbol").endswith("USD")
    held = marks.groupBy("symbol").agg(
        F.count("*").alias("n_positions"), F.count(F.when(valued, 1)).alias("n_valued"), F.sum(F.when(valued, F.abs("mark"))).alias("gross_usd")
    )
    desks = symbols.groupBy(F.col("s").alias("symbol")).agg(F.min_by("desk", "row_no").alias("desk"))
    limit = F.when(F.regexp_like("limit_usd", F.lit(r"\A[0-9]+\z")), F.col("limit_usd").try_cast("decimal(38,0)"))
    roster = traders.groupBy("desk").agg(F.count("*").alias("n_traders"), F.sum(limit).alias("limit_usd"))
    both = held.join(desks, "symbol", "left").drop("symbol").unionByName(roster, allowMissingColumns=True)
    names = {"n_traders": "long", "limit_usd": "decimal(38,0)", "n_positions": "long", "n_valued": "long", "gross_usd": MARK}
    sums = both.groupBy("desk").agg(*(F.coalesce(F.sum(n), F.lit(0)).cast(t).alias(n) for n, t in names.items()))
    # limits are whole numbers, so the value rounded up compares alike and keeps every digit
    return sums.withColumn("over_limit", F.ceil("gross_usd") > F.col("limit_usd"))
