"""Streaming jobs run over the landed tables until they are drained.

Each job gets fresh output and checkpoint folders under the session's shared
folder, processes everything available, stops, and returns its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.jobs import streamed
from tidelake.jobs.changes import capture_routing
from tidelake.plans.connect import BALANCES, FILLS, with_columns_of
from tidelake.plans.sheets import refresh_sheet, tiers_sheet
from tidelake.streaming import pipelines as run
from tidelake.streaming.tables import start_trade_ingest, trade_table
from tidelake.workspace import fresh_name, new_location


def topic_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade topic into a typed, append-only trade table of the catalog."""
    return trade_table(spark, ingested(spark, folder))


def ingested(spark: SparkSession, folder: str) -> str:
    """The name of a new trade table that holds every record of the trade topic."""
    home, table = new_location(spark, "trades"), f"lake.{fresh_name('trades')}"
    records = run.read_stream(spark, *streamed(spark, folder, "topic_records"))
    start_trade_ingest(records, table, f"{home}/checkpoint", location=f"{home}/table")
    return table


def dedupe_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    home = new_location(spark, "dedupe_topic_stream")
    source, only = streamed(spark, folder, "topic_records")
    run.start_dedupe(spark, source, f"{home}/out", f"{home}/checkpoint", file_glob=only)
    return spark.read.parquet(f"{home}/out")


def streaming_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    home = new_location(spark, "streaming_minute_bars")
    source, only = streamed(spark, folder, "topic_records")
    run.start_minute_bars(spark, source, f"{home}/bars", f"{home}/checkpoint", file_glob=only)
    return spark.read.parquet(f"{home}/bars")


def running_symbol_counts(spark: SparkSession, folder: str) -> DataFrame:
    home = new_location(spark, "running_symbol_counts")
    source, only = streamed(spark, folder, "topic_records")
    run.start_symbol_counts(spark, source, f"{home}/counts", f"{home}/checkpoint", file_glob=only)
    return spark.read.parquet(f"{home}/counts")


def watermarked_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    home = new_location(spark, "watermarked_minute_bars")
    source, only = streamed(spark, folder, "topic_records")
    run.start_watermarked_bars(spark, source, f"{home}/bars", f"{home}/checkpoint", file_glob=only)
    return spark.read.parquet(f"{home}/bars")


def feed_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Frames to topic to typed trade table, both stages checkpointed."""
    home = new_location(spark, "feed_to_table")
    source, only = streamed(spark, folder, "feed_frames")
    run.start_frames_to_topic(spark, source, f"{home}/topic", f"{home}/quarantine",
                              f"{home}/checkpoint-publish", file_glob=only)
    table = f"lake.{fresh_name('trades')}"
    start_trade_ingest(run.read_stream(spark, f"{home}/topic"), table, f"{home}/checkpoint-ingest", location=f"{home}/table")
    return trade_table(spark, table)


def sink_topics(spark: SparkSession, folder: str,
                routes: dict[str, str] | None = None) -> DataFrame:
    """Land each routed JSON topic in its own table; returns the fills table."""
    routes = routes or {"ops.fills": "fills", "ops.balances": "balances"}
    home = new_location(spark, "sink_topics")
    source, only = streamed(spark, folder, "connect_records")
    for topic, name in routes.items():
        run.start_sink_topic(spark, source, topic, f"{home}/{name}", f"{home}/checkpoint-{name}", file_glob=only)
    fills = run.read_landed_table(spark, f"{home}/fills")
    return with_columns_of(fills, FILLS) if fills is not None else spark.createDataFrame([], FILLS)


def stream_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current positions kept up to date from the change stream, merged per micro-batch."""
    home = new_location(spark, "stream_apply_changes")
    source, only = streamed(spark, folder, "change_events")
    base = spark.read.parquet(f"{folder.rstrip('/')}/position_rows.parquet")
    run.start_apply_changes(spark, base, source, f"{home}/table", f"{home}/checkpoint", file_glob=only)
    current = run.read_current_version(spark, f"{home}/table")
    return current if current is not None else base


def current_balances_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest balance per account and currency, merged per micro-batch."""
    home = new_location(spark, "current_balances")
    source, only = streamed(spark, folder, "connect_records")
    run.start_balance_upsert(spark, source, f"{home}/table", f"{home}/checkpoint", file_glob=only)
    current = run.read_current_version(spark, f"{home}/table")
    return current.drop("partition", "offset") if current is not None else spark.createDataFrame([], BALANCES)


def publish_captured(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the captured tables' change records to their own topics; returns which record went where."""
    home = new_location(spark, "captured_topics")
    source, only = streamed(spark, folder, "change_events")
    run.start_capture_publish(spark, source, f"{home}/topics", f"{home}/checkpoint", file_glob=only)
    return capture_routing(spark, folder)


def _sheet_refresh(spark: SparkSession, folder: str, sheet_id: str | None, append: bool) -> DataFrame:
    exports = spark.read.parquet(f"{folder.rstrip('/')}/sheet_exports.parquet")
    sheet = sheet_id or tiers_sheet(exports)
    home = new_location(spark, "refresh_sheet")
    source, only = streamed(spark, folder, "sheet_exports")
    run.start_sheet_refresh(spark, source, sheet, f"{home}/table", f"{home}/checkpoint", append=append, file_glob=only)
    table = run.read_refreshed_sheet(spark, f"{home}/table", append)
    return table if table is not None else refresh_sheet(exports, sheet)


def refresh_sheet_stream(spark: SparkSession, folder: str, sheet_id: str | None = None) -> DataFrame:
    """Overwrite-mode refresh of a sheet (by default the tiers sheet) as a stream of landed files."""
    return _sheet_refresh(spark, folder, sheet_id, append=False)


def refresh_sheet_append_stream(spark: SparkSession, folder: str, sheet_id: str | None = None) -> DataFrame:
    """Append-mode refresh of a sheet (by default the tiers sheet) as a stream of landed files."""
    return _sheet_refresh(spark, folder, sheet_id, append=True)
