"""Bars and aggregates over clean trades (see ``operators.trades.clean_trades``).

All of these are hash aggregations on (symbol, time bucket): Spark combines map
side before the shuffle, so a symbol carrying a large share of all trades still
sends at most one partial row per bucket from each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.columns import instant
from tidelake.operators.trades import epoch_ms_to_timestamp, floor_to, time_price_key

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def ohlc_bars(trades: DataFrame, width_ms: int, bucket_col: str) -> DataFrame:
    """Open, high, low, close, volume and notional per symbol and bucket, as doubles.

    Open and close are the prices of the trades with the smallest and largest
    (t, p); a null volume adds nothing to the sums.
    """
    order = time_price_key(F.col("t"), F.col("p"))
    return (
        trades.groupBy("s", floor_to(F.col("t"), width_ms).alias(bucket_col))
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.min_by("p", order).alias("open_p"),
            F.max("p").alias("high_p"),
            F.min("p").alias("low_p"),
            F.max_by("p", order).alias("close_p"),
            F.sum("v").alias("volume"),
            F.round(F.sum(F.col("p") * F.col("v")), 8).alias("notional"),
        )
        .select(
            "s",
            bucket_col,
            "n_trades",
            *[F.col(c).cast("double").alias(c) for c in
              ["open_p", "high_p", "low_p", "close_p", "volume", "notional"]],
        )
    )


def daily_bars(trades: DataFrame) -> DataFrame:
    return ohlc_bars(trades, DAY_MS, "day_ms")


def minute_bars(trades: DataFrame) -> DataFrame:
    return ohlc_bars(trades, MINUTE_MS, "minute_ms")


def hourly_vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price per symbol and hour, over trades with v > 0."""
    return (
        trades.where(F.col("v") > 0)
        .groupBy("s", floor_to(F.col("t"), HOUR_MS).alias("hour_ms"))
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.sum("v").alias("vol"),
            F.sum(F.col("p") * F.col("v")).alias("pv"),
        )
        .select(
            "s",
            "hour_ms",
            "n_trades",
            F.col("vol").cast("double").alias("volume"),
            # exact decimal sums, divided as doubles: a decimal quotient of
            # these types would keep only six decimals
            (F.col("pv").cast("double") / F.col("vol").cast("double")).alias("vwap"),
        )
    )


def sliding_volume(trades: DataFrame, size_ms: int = 300_000, slide_ms: int = MINUTE_MS) -> DataFrame:
    """Trade count and volume per symbol in windows of ``size_ms`` sliding by ``slide_ms``.

    Each trade is expanded into the ``size_ms / slide_ms`` windows that hold it
    (a bounded fan-out), then aggregated with map-side combine.
    """
    n = size_ms // slide_ms
    last_start = floor_to(F.col("t"), slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.try_subtract(last_start, k * slide_ms))
    return (
        trades.select("s", "v", F.explode(starts).alias("w"))
        .groupBy("s", "w")
        .agg(F.count(F.lit(1)).alias("n_trades"), F.sum("v").alias("volume"))
        .select(
            "s",
            epoch_ms_to_timestamp(F.col("w")).alias("window_start"),
            epoch_ms_to_timestamp(F.try_add("w", F.lit(size_ms))).alias("window_end"),
            "n_trades",
            F.col("volume").cast("double").alias("volume"),
        )
    )


def trade_rollup(trades: DataFrame) -> DataFrame:
    """Trade and distinct-price counts per (symbol, day), per symbol and overall."""
    return (
        trades.withColumn("day_ms", floor_to(F.col("t"), DAY_MS))
        .rollup("s", "day_ms")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count(F.lit(1)).alias("n_trades"),
            F.count_distinct("p").alias("n_prices"),
        )
        .select("s", "day_ms", "level", "n_trades", "n_prices")
    )


def _exact_floor_log10(x):
    """floor(log10(x)) for a positive decimal, decided on the decimal value."""
    guess = F.floor(F.log10(x.cast("double"))).cast("int")
    low = F.concat(F.lit("1E"), guess.cast("string")).try_cast(T.DecimalType(38, 16))
    high = F.concat(F.lit("1E"), (guess + 1).cast("string")).try_cast(T.DecimalType(38, 16))
    return (
        F.when(x < low, guess - 1)
        .when(high.isNotNull() & (x >= high), guess + 1)
        .otherwise(guess)
    )


def trade_size_histogram(trades: DataFrame) -> DataFrame:
    """Trades per symbol and power of ten of notional, over trades with v > 0."""
    pv = F.col("p") * F.col("v")
    return (
        trades.where(F.col("v") > 0)
        .select("s", pv.alias("pv"))
        .groupBy("s", _exact_floor_log10(F.col("pv")).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.round(F.sum("pv"), 8).cast(T.DecimalType(38, 8)).alias("notional"),
        )
    )


def symbol_leaderboard(bars: DataFrame, top: int = 10) -> DataFrame:
    """Top symbols by notional per day, with their share of the day's notional.

    The window is per day over one row per symbol, so its size is bounded by
    the number of listed symbols, not by the number of trades.
    """
    day = Window.partitionBy("day_ms")
    ranked = bars.select(
        "day_ms",
        "s",
        "notional",
        F.row_number().over(day.orderBy(F.col("notional").desc(), F.col("s"))).alias("rank"),
        (F.col("notional") / F.sum("notional").over(day)).alias("share"),
    )
    return ranked.where(F.col("rank") <= top).select(
        "day_ms", F.col("rank").cast("int").alias("rank"), "s", "notional", "share"
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return against the symbol's previous day with a bar."""
    prev = F.lag("close_p").over(Window.partitionBy("s").orderBy("day_ms"))
    return bars.select(
        "s", "day_ms", "close_p", prev.alias("prev_close")
    ).withColumn("ret", F.col("close_p") / F.col("prev_close") - 1)


def realized_volatility(minute: DataFrame) -> DataFrame:
    """Square root of the summed squared log returns of consecutive minute closes per day."""
    day = floor_to(F.col("minute_ms"), DAY_MS)
    w = Window.partitionBy("s", "day_ms").orderBy("minute_ms")
    r = F.ln(F.col("close_p") / F.lag("close_p").over(w))
    return (
        minute.select("s", "minute_ms", "close_p", day.alias("day_ms"))
        .select("s", "day_ms", r.alias("r"))
        .groupBy("s", "day_ms")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.coalesce(F.sqrt(F.sum(F.col("r") * F.col("r"))), F.lit(0.0)).alias("realized_vol"),
        )
        .select("s", "day_ms", "n_bars", (F.col("n_bars") - 1).alias("n_returns"), "realized_vol")
    )


def trade_scalars(typed: DataFrame) -> DataFrame:
    """Per-trade exchange, pair, time as a timestamp, minute and notional."""
    from tidelake.operators.trades import exact_product_8

    colon = F.instr(F.col("s"), ":")
    return typed.where(F.col("s").isNotNull() & F.col("t").isNotNull()).select(
        "s",
        F.substring_index(F.col("s"), ":", 1).alias("exchange"),
        F.when(colon > 0, F.expr("substring(s, instr(s, ':') + 1)")).alias("pair"),
        epoch_ms_to_timestamp(F.col("t")).alias("ts"),
        epoch_ms_to_timestamp(floor_to(F.col("t"), MINUTE_MS)).alias("minute"),
        exact_product_8(F.col("p"), F.col("v")).alias("notional"),
    )


def largest_trades(trades: DataFrame, k: int = 100, from_ms: int | None = None,
                   to_ms: int | None = None) -> DataFrame:
    """The k largest trades by notional in [from_ms, to_ms).

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so no task ever sorts the whole input.
    """
    df = trades.where(F.col("v").isNotNull())
    if from_ms is not None:
        df = df.where(F.col("t") >= from_ms)
    if to_ms is not None:
        df = df.where(F.col("t") < to_ms)
    order = [F.col("notional").desc(), F.col("t"), F.col("s"), F.col("v").desc()]
    top = (
        df.select("s", "t", "p", "v", (F.col("p") * F.col("v")).alias("notional"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "s", "t", "p", "v",
        F.round(F.col("notional"), 8).cast(T.DecimalType(38, 8)).alias("notional"),
    )


def last_prices(trades: DataFrame) -> DataFrame:
    """Latest price per symbol: the price of its largest (t, p) trade."""
    order = time_price_key(F.col("t"), F.col("p"))
    return trades.groupBy("s").agg(
        F.max("t").alias("last_t"), F.max_by("p", order).alias("last_p"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def restated_bars(trades: DataFrame) -> DataFrame:
    """Daily bars that late trades reached after the day's end: as known then (``first_``) beside the final ones.

    ``trades`` carry their record's broker ``timestamp``; from the end of their day on they are late.
    """
    day = floor_to(F.col("t"), DAY_MS)
    known = F.unix_millis(instant(F.col("timestamp")))
    late = F.coalesce(known >= F.try_add(day, F.lit(DAY_MS)), F.lit(False))
    order = time_price_key(F.col("t"), F.col("p"))

    def bar(own: Column, prefix: str) -> list[Column]:
        # a null order or value takes a trade out of the aggregate
        pick = lambda c: F.when(own, c)
        values = {
            "open_p": F.min_by("p", pick(order)), "high_p": F.max(pick(F.col("p"))), "low_p": F.min(pick(F.col("p"))),
            "close_p": F.max_by("p", pick(order)), "volume": F.sum(pick(F.coalesce("v", F.lit(0).cast("decimal(18,8)")))),
        }
        return [c.cast("double").alias(prefix + name) for name, c in values.items()]

    return trades.groupBy("s", day.alias("day_ms")).agg(
        F.count("*").alias("n_trades"), F.count_if(late).alias("n_late"), *bar(F.lit(True), ""), *bar(~late, "first_")
    ).where("n_late > 0")
