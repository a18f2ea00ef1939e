"""Approximate per-group statistics at sketch cost.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
behind ``percentile_approx``; both merge map side, so a symbol carrying a third
of all trades still sends one small sketch per task. Heavy hitters need no
sketch at all: the (day, symbol) counts are a partial aggregation whose output
is as small as the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.operators.trades import floor_to
from tidelake.plans.bars import DAY_MS

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.02
# percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Reporting threshold for heavy hitters, between the must-report and
# must-not-report shares of 2.5% and 1.5%.
HEAVY_SHARE = 0.02


def _by_day(trades: DataFrame):
    return trades.groupBy("s", floor_to(F.col("t"), DAY_MS).alias("day_ms"))


def approx_distinct_prices(trades: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return _by_day(trades).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.approx_count_distinct("p", rsd).alias("approx_prices"),
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("p", [0.5, 0.95], accuracy)
    return _by_day(trades).agg(F.count(F.lit(1)).alias("n_trades"), q.alias("q")).select(
        "s", "day_ms", "n_trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def approx_top_symbols(trades: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Symbols holding at least ``share`` of a day's trades, with their counts."""
    counts = _by_day(trades).agg(F.count(F.lit(1)).alias("approx_count"))
    # one row per (day, symbol): the window per day spans the day's symbols only
    day_total = F.sum("approx_count").over(Window.partitionBy("day_ms"))
    return counts.withColumn("day_n", day_total).where(
        F.col("approx_count") >= F.col("day_n") * share
    ).select("day_ms", "s", "approx_count")
