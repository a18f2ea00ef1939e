"""Queries over landed feed frames: publishing trades, quarantine and monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.columns import instant
from tidelake.operators.frames import frame_trades, parse_frames
from tidelake.operators.trades import floor_to

HOUR_MS = 3_600_000


def hour_of(moment: Column) -> Column:
    """The UTC hour that a moment falls in, in every session."""
    return F.timestamp_millis(floor_to(F.unix_millis(moment), HOUR_MS))


def frames_to_topic(frames: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """One keyed trade record per trade of each valid trade frame.

    A frame landed twice under one frame_id publishes once; under two ids, twice.
    """
    trades = frame_trades(parse_frames(frames)).drop("received_at")
    if symbols:
        trades = trades.where(F.col("s").isin(list(symbols)))
    # copies of a frame are identical rows, so their trades are identical rows too
    trades = trades.distinct()
    return trades.select(
        "frame_id", "pos", F.encode(F.col("s"), "UTF-8").alias("key"), "c", "p", "s", "t", "v"
    )


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Frames the validation rejects, with the first failed check."""
    rejected = parse_frames(frames).where(F.col("reason").isNotNull())
    return rejected.select(
        "frame_id", instant(F.col("received_at")).alias("received_at"), "reason", "frame"
    ).distinct()


def frame_kind_counts(frames: DataFrame) -> DataFrame:
    """Hourly frames by kind (trade, ping, unknown, rejected) and the trades they carry."""
    parsed = parse_frames(frames)
    kind = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("type") == "trade", "trade")
        .when(F.col("type") == "ping", "ping")
        .otherwise("unknown")
    )
    per_frame = parsed.select(
        "frame_id",
        hour_of(instant(F.col("received_at"))).alias("hour"),
        kind.alias("kind"),
        F.coalesce(F.size("trades"), F.lit(0)).cast("bigint").alias("n"),
    ).distinct()
    return per_frame.groupBy("hour", "kind").agg(
        F.count(F.lit(1)).alias("n_frames"), F.sum("n").alias("n_trades")
    )


def frame_latency(frames: DataFrame) -> DataFrame:
    """Hourly lag between trade time and frame arrival for published trades."""
    # copies of a frame are identical rows, so its id, the position and the times tell its trades apart
    trades = frame_trades(parse_frames(frames)).select("frame_id", "received_at", "pos", "t").distinct()
    received = instant(F.col("received_at"))
    # a lag beyond 64 bits is counted, but has no number
    lag = F.try_subtract(F.unix_millis(received), F.col("t"))
    per_trade = trades.select(hour_of(received).alias("hour"), lag.alias("lag_ms"))
    return per_trade.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("lag_ms") > 60_000, 1)).alias("n_late"),
    )


def first_failures(parsed: DataFrame, *keys: str) -> DataFrame:
    """Where each session first fails: ``stop``, the smallest (received_at, frame_id) of a rejected frame."""
    failed = parsed.where(F.col("reason").isNotNull())
    return failed.groupBy("conn_id", *keys).agg(F.min(F.struct("received_at", "frame_id", "reason")).alias("stop"))


def before_stop() -> Column:
    """Whether a frame comes before its session's ``stop``."""
    stop = F.struct(F.col("stop.received_at"), F.col("stop.frame_id"))
    return F.col("stop").isNull() | (F.struct("received_at", "frame_id") < stop)


def feed_stops(frames: DataFrame) -> DataFrame:
    """Per session: the bad frame that ends it, the trades sent before and those lost after it.

    This is how a feed runs that stops at the first error. Sessions are summed up hour by hour, and single
    frames are looked at only in the hour of the stop, so a session of any length spans many tasks.
    """
    parsed = parse_frames(frames, "conn_id").select(
        "conn_id", "frame_id", "received_at", "reason", F.coalesce(F.size("trades"), F.lit(0)).cast("long").alias("n")
    ).distinct().withColumn("hour", F.date_trunc("hour", "received_at"))
    hours = parsed.groupBy("conn_id", "hour").agg(F.count("*").alias("n_frames"), F.sum("n").alias("n"))
    stops = first_failures(parsed).withColumn("stop_hour", F.date_trunc("hour", "stop.received_at"))
    whole = hours.join(stops, "conn_id", "left")
    sent = F.col("stop").isNull() | (F.col("hour") < F.col("stop_hour"))
    parts = whole.select(
        "conn_id", "stop", "n_frames",
        F.when(sent, F.col("n")).otherwise(0).alias("n_sent"), F.when(F.col("hour") > F.col("stop_hour"), F.col("n")).otherwise(0).alias("n_lost"),
    )
    split = parsed.join(stops.withColumnRenamed("stop_hour", "hour"), ["conn_id", "hour"]).select(
        "conn_id", "stop", F.lit(0).cast("long").alias("n_frames"),
        F.when(before_stop(), F.col("n")).otherwise(0).alias("n_sent"), F.when(before_stop(), 0).otherwise(F.col("n")).alias("n_lost"),
    )
    total = parts.unionByName(split).groupBy("conn_id").agg(
        F.max("stop").alias("stop"), *(F.sum(c).alias(c) for c in ("n_frames", "n_sent", "n_lost"))
    )
    return total.select(
        "conn_id", "n_frames", F.col("stop.frame_id").alias("stop_frame_id"), instant(F.col("stop.received_at")).alias("stopped_at"),
        F.col("stop.reason").alias("reason"), "n_sent", "n_lost",
    )
