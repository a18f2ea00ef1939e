"""Trade analytics over the trade topic: bars, rankings, sequences and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs import table
from tidelake.operators.trades import clean_trades, typed_trades
from tidelake.plans import bars, changes, correlation, positions, sequences, sketches


def trades(spark: SparkSession, folder: str) -> DataFrame:
    """Analysable trades from the landed trade topic."""
    return clean_trades(table(spark, folder, "topic_records"))


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.daily_bars(trades(spark, folder))


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.minute_bars(trades(spark, folder))


def hourly_vwap(spark: SparkSession, folder: str) -> DataFrame:
    return bars.hourly_vwap(trades(spark, folder))


def sliding_volume(spark: SparkSession, folder: str) -> DataFrame:
    return bars.sliding_volume(trades(spark, folder))


def trade_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return bars.trade_rollup(trades(spark, folder))


def trade_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return bars.trade_size_histogram(trades(spark, folder))


def symbol_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return bars.symbol_leaderboard(daily_bars(spark, folder))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return bars.daily_returns(daily_bars(spark, folder))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return bars.realized_volatility(minute_bars(spark, folder))


def trade_scalars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.trade_scalars(typed_trades(table(spark, folder, "topic_records")))


def largest_trades(spark: SparkSession, folder: str) -> DataFrame:
    return bars.largest_trades(trades(spark, folder))


def last_prices(spark: SparkSession, folder: str) -> DataFrame:
    return bars.last_prices(trades(spark, folder))


def trade_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.trade_sequence(trades(spark, folder))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.price_spikes(trades(spark, folder))


def ewma_prices(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.ewma_prices(trades(spark, folder))


def trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.trading_sessions(trades(spark, folder))


def approx_distinct_prices(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_prices(trades(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_price_quantiles(trades(spark, folder))


def approx_top_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_symbols(trades(spark, folder))


def position_marks(spark: SparkSession, folder: str) -> DataFrame:
    current = changes.apply_changes(table(spark, folder, "position_rows"),
                                    table(spark, folder, "change_events"))
    return positions.position_marks(current, last_prices(spark, folder))


def account_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return positions.account_exposure(position_marks(spark, folder))


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.return_correlation(minute_bars(spark, folder))


def return_correlation_window(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.return_correlation_window(minute_bars(spark, folder))


def symbol_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.symbol_clusters(daily_bars(spark, folder))


def restated_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.restated_bars(clean_trades(table(spark, folder, "topic_records"), "timestamp"))
