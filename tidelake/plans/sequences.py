"""Queries over each symbol's trades in order: numbering, jumps, decay, sessions.

All of them run on ``operators.sequence``: one range-partitioned sort of the
narrow trade columns, then a vectorised scan. No task ever holds more than a
few Arrow batches, however many trades a single symbol has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.operators.sequence import (
    SPLIT,
    V_NULL,
    from_unscaled,
    scan_partitions,
    sorted_trades,
)
from tidelake.operators.trades import epoch_ms_to_timestamp, floor_to
from tidelake.plans.bars import DAY_MS


def _volume(col):
    return F.when(col != F.lit(V_NULL), from_unscaled(col, 18))


def trade_lags(trades: DataFrame) -> DataFrame:
    """Every trade with its number, its predecessor and the moving volume of ten."""
    scanned = scan_partitions(sorted_trades(trades), "lags")
    moving = F.col("mv_hi").cast(T.DecimalType(38, 0)) * F.lit(SPLIT) + F.col("mv_lo")
    return scanned.select(
        "s",
        "t",
        from_unscaled(F.col("p_u"), 18).alias("p"),
        _volume(F.col("v_u")).alias("v"),
        "trade_no",
        F.when(F.col("has_prev"), F.col("prev_t")).alias("prev_t"),
        F.when(F.col("has_prev"), from_unscaled(F.col("prev_p_u"), 18)).alias("prev_p"),
        from_unscaled(moving, 28).alias("moving_volume"),
    )


def trade_sequence(trades: DataFrame) -> DataFrame:
    """Per symbol in (t, p, v) order: trade_no, price change and ten-trade moving volume."""
    lags = trade_lags(trades)
    return lags.select(
        "s",
        "t",
        "p",
        "v",
        "trade_no",
        (F.col("p") - F.col("prev_p")).cast(T.DecimalType(19, 8)).alias("price_change"),
        "moving_volume",
    )


def price_spikes(trades: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Trades whose price moves more than ``threshold`` from the symbol's previous trade.

    The comparison is made on the exact decimal ratio; only the reported
    change is a double.
    """
    lags = trade_lags(trades).where(F.col("prev_p").isNotNull())
    ratio = F.col("p") / F.col("prev_p") - F.lit(1)
    return lags.where(F.abs(ratio) > F.lit(str(threshold)).cast(T.DecimalType(38, 18))).select(
        "s", "t", "p", "prev_t", "prev_p", ratio.cast("double").alias("change")
    )


def ewma_prices(trades: DataFrame) -> DataFrame:
    """The exponentially weighted price (alpha 0.1) after each symbol's last trade of a day."""
    scanned = scan_partitions(sorted_trades(trades), "ewma")
    return (
        scanned.groupBy("s", floor_to(F.col("t"), DAY_MS).alias("day_ms"))
        .agg(F.count(F.lit(1)).alias("n_trades"), F.max_by("ewma", "trade_no").alias("last_ewma"))
    )


def trading_sessions(trades: DataFrame) -> DataFrame:
    """Runs of a symbol's trades with gaps under five minutes, one row per run."""
    scanned = scan_partitions(sorted_trades(trades), "sessions")
    return (
        scanned.groupBy("s", "session_start")
        .agg(
            F.max("t").alias("last_t"),
            F.count(F.lit(1)).alias("n_trades"),
            F.sum(_volume(F.col("v_u"))).alias("volume"),
        )
        .select(
            "s",
            epoch_ms_to_timestamp(F.col("session_start")).alias("session_start"),
            epoch_ms_to_timestamp(F.try_add("last_t", F.lit(300_000))).alias("session_end"),
            "n_trades",
            F.col("volume").cast("double").alias("volume"),
        )
    )
