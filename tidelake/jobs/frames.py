"""Jobs over the landed feed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs import table
from tidelake.plans import frames as plan


def frames_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    return plan.frames_to_topic(table(spark, folder, "feed_frames"))


def rejected_frames(spark: SparkSession, folder: str) -> DataFrame:
    return plan.rejected_frames(table(spark, folder, "feed_frames"))


def frame_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    return plan.frame_kind_counts(table(spark, folder, "feed_frames"))


def frame_latency(spark: SparkSession, folder: str) -> DataFrame:
    return plan.frame_latency(table(spark, folder, "feed_frames"))


def feed_stops(spark: SparkSession, folder: str) -> DataFrame:
    return plan.feed_stops(table(spark, folder, "feed_frames"))
