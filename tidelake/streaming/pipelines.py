"""Structured Streaming jobs over landed topics and feed frames.

Every job reads its input as a file stream, keeps its state and progress in a
checkpoint folder, and writes through a sink whose commits go together with the
checkpoint, so a job can be stopped at any point and restarted on the same
checkpoint without losing or repeating anything:

* append-only results use the file sink, whose commit log records exactly
  which files belong to each micro-batch;
* aggregates kept current (bars, counts) run in complete mode and rewrite their
  table from ``foreachBatch``, which is idempotent for a replayed batch.

Records are identified by (topic, partition, offset) and redelivered copies can
arrive at any later point, so de-duplication keeps every seen identity in the
state store; on a cluster, configure the RocksDB state store provider so this
state lives on executor disks rather than in memory.

With ``available_now`` a job processes everything available when it starts
and then stops; otherwise it keeps running. ``wait`` blocks until it stops.
Sources are folders of landed files; ``file_glob`` keeps the matching ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.columns import instant
from tidelake.functions.trades import DEFAULT_DECIMAL, TRADE_FIELDS
from tidelake.operators.changes import POSITION_COLUMNS, position_changes, positions_base
from tidelake.operators.connect import land_topic
from tidelake.operators.frames import frame_trades, parse_frames
from tidelake.operators.sheets import export_rows, first_columns, judge_exports
from tidelake.operators.trades import clean_trades, epoch_ms_to_timestamp, parse_records, time_price_key
from tidelake.plans import bars
from tidelake.plans.changes import routed_records
from tidelake.plans.connect import latest_balances, reported
from tidelake.plans.frames import before_stop, first_failures
from tidelake.sources.topics import RECORD_ID, Sink, folder_sink, read_topic


def read_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed files in folder ``path`` (those matching ``file_glob``) as a stream."""
    return read_topic(spark, path, streaming=True, file_glob=file_glob,
                      max_files_per_trigger=max_files_per_trigger)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool, name: str):
    writer = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(availableNow=True) if available_now else writer


# -- ingest -----------------------------------------------------------------


def typed_trade_stream(records: DataFrame, decimal_type=DEFAULT_DECIMAL) -> DataFrame:
    """Each distinct record of a record stream as a typed trade row."""
    distinct = records.dropDuplicates(RECORD_ID)
    return parse_records(distinct, decimal_type).select(*TRADE_FIELDS)


def start_dedupe(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                 available_now: bool = True, wait: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Pass each record of the landed topic through once, all columns unchanged.

    Broker times are written as TIMESTAMP instants (times are UTC).
    """
    records = read_topic(spark, source, streaming=True, file_glob=file_glob).dropDuplicates(RECORD_ID)
    records = records.withColumn("timestamp", instant(F.col("timestamp")))
    query = _writer(records, checkpoint, available_now, "topic_dedupe").format("parquet") \
        .outputMode("append").start(out_path)
    return _finish(query, wait)


# -- aggregates kept current -------------------------------------------------


def _overwrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_minute_bars(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                      available_now: bool = True, wait: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Minute bars updated by every trade, however late; the table always holds all bars."""
    trades = clean_trades(read_topic(spark, source, streaming=True, file_glob=file_glob))
    result = bars.minute_bars(trades)
    query = _writer(result, checkpoint, available_now, "minute_bars").outputMode("complete") \
        .foreachBatch(_overwrite_table(out_path)).start()
    return _finish(query, wait)


def start_symbol_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        available_now: bool = True, wait: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Running trade count and latest trade time per symbol."""
    rows = typed_trade_stream(read_topic(spark, source, streaming=True, file_glob=file_glob))
    counts = rows.where(F.col("s").isNotNull()).groupBy("s").agg(
        F.count(F.lit(1)).alias("n_trades"), F.max("t").alias("last_t")
    )
    query = _writer(counts, checkpoint, available_now, "symbol_counts").outputMode("complete") \
        .foreachBatch(_overwrite_table(out_path)).start()
    return _finish(query, wait)


def start_watermarked_bars(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           delay: str = "10 minutes", available_now: bool = True,
                           wait: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Minute bars written once, when the watermark closes their minute.

    The watermark trails the largest trade time seen by ``delay``; trades older
    than it are dropped, and so is the de-duplication state of their records.
    """
    records = read_topic(spark, source, streaming=True, file_glob=file_glob)
    parsed = parse_records(records, keep=(*RECORD_ID, "timestamp"))
    trades = parsed.select(
        *RECORD_ID, "s", "t",
        F.col("p").try_cast("decimal(18,8)").alias("p"),
        F.col("v").try_cast("decimal(18,8)").alias("v"),
        epoch_ms_to_timestamp(F.col("t")).alias("ts"), instant(F.col("timestamp")).alias("sent_at"),
    ).where(F.col("s").isNotNull() & F.col("ts").isNotNull() & (F.col("p") > 0))
    # a trade time far ahead of the broker's would close the minutes of all later trades
    trades = trades.where(F.col("ts") <= F.col("sent_at") + F.expr("INTERVAL 1 DAY")).drop("sent_at")
    deduped = trades.withWatermark("ts", delay).dropDuplicates([*RECORD_ID, "ts"])
    order = time_price_key(F.col("t"), F.col("p"))
    result = deduped.groupBy("s", F.window("ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.min_by("p", order).cast("double").alias("open_p"),
        F.max("p").cast("double").alias("high_p"),
        F.min("p").cast("double").alias("low_p"),
        F.max_by("p", order).cast("double").alias("close_p"),
        F.sum("v").cast("double").alias("volume"),
        F.round(F.sum(F.col("p") * F.col("v")), 8).cast("double").alias("notional"),
    ).select(
        "s", F.unix_millis(F.col("w.start")).alias("minute_ms"), "n_trades", "open_p", "high_p",
        "low_p", "close_p", "volume", "notional",
    )
    query = _writer(result, checkpoint, available_now, "watermarked_bars").format("parquet") \
        .outputMode("append").start(out_path)
    return _finish(query, wait)


# -- the feed ---------------------------------------------------------------


class FeedStopped(RuntimeError):
    """A feed that stops at errors met a frame it can't publish."""


def start_frames_to_topic(spark: SparkSession, frames: str | DataFrame, out: str | Sink, quarantine_path: str,
                          checkpoint: str, topic: str = "mkt.trades.v1", available_now: bool = True,
                          wait: bool = True, file_glob: str | None = None, symbols: Sequence[str] | None = None,
                          on_error: str = "quarantine") -> StreamingQuery:
    """Publish each valid frame's trades to the topic; quarantine the rest.

    ``frames`` is a folder of landed frames or any stream of them, ``out`` a folder or a sink such as
    ``broker_sink``. ``symbols`` keeps the trades of some symbols only. With ``on_error="fail"`` every session
    (``conn_id``) ends at its first bad frame: the trades before it are published, none of that
    frame or of later ones, and the run fails with ``FeedStopped``.

    Each micro-batch writes its records and its rejected frames to folders
    named by the batch id, so a replayed batch overwrites its own output and a
    restart publishes no frame twice. A broker assigns offsets itself; landed
    here, a record's partition and offset are derived from its frame and position:
    the offset holds the low 48 bits of frame_id and the low 16 of pos, the
    partition the rest, so they are unique and the same on every replay.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error is 'quarantine' or 'fail', not {on_error!r}")
    stream = read_stream(spark, frames, file_glob) if isinstance(frames, str) else frames
    sink = folder_sink(out) if isinstance(out, str) else out

    def publish(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_frames(batch, *(["conn_id"] if on_error == "fail" else [])).persist()
        sent = parsed
        if on_error == "fail":
            sent = parsed.join(first_failures(parsed), "conn_id", "left").where(before_stop())
        trades = frame_trades(sent)
        if symbols:
            trades = trades.where(F.col("s").isin(list(symbols)))
        records = trades.select(
            F.encode(F.col("s"), "UTF-8").alias("key"),
            F.encode(
                F.to_json(F.struct("c", "p", "s", "t", "v")), "UTF-8"
            ).alias("value"),
            F.lit(topic).alias("topic"),
            (F.shiftrightunsigned("frame_id", 48) * (1 << 15) + F.shiftright("pos", 16)).cast("int").alias("partition"),
            F.shiftleft("frame_id", 16).bitwiseOR(F.col("pos").bitwiseAND(F.lit((1 << 16) - 1))).alias("offset"),
            F.col("received_at").alias("timestamp"),
        )
        sink(records, batch_id)
        parsed.where(F.col("reason").isNotNull()).select(
            "frame_id", "received_at", "reason", "frame"
        ).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        stopped = first_failures(parsed).orderBy("stop").first() if on_error == "fail" else None
        parsed.unpersist()
        if stopped:
            raise FeedStopped(f"session {stopped['conn_id']} sent a bad frame: {stopped['stop'].asDict()}")

    query = _writer(stream.dropDuplicates(["frame_id"]), checkpoint, available_now, "frames_to_topic").foreachBatch(publish).start()
    return _finish(query, wait)


# -- typed JSON topics --------------------------------------------------------


def start_sink_topic(spark: SparkSession, source: str, topic: str, table_path: str, checkpoint: str,
                     available_now: bool = True, wait: bool = True,
                     file_glob: str | None = None) -> StreamingQuery:
    """Land one typed JSON topic in an append-only table that follows schema additions.

    Each micro-batch is typed by the schemas its own records declare and
    written to a folder named by the batch id (a replayed batch overwrites its
    own folder); reading the table with ``mergeSchema`` unions the columns, so
    a field added later is a nullable column, null in older rows.
    """
    records = read_topic(spark, source, topics=[topic], streaming=True, file_glob=file_glob)
    distinct = records.dropDuplicates(RECORD_ID)

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = land_topic(batch, topic).drop(*RECORD_ID, "timestamp")
        if not rows.columns:  # no record of the batch declares a field
            return
        rows.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    query = _writer(distinct, checkpoint, available_now, f"sink_{topic}").foreachBatch(land).start()
    return _finish(query, wait)


def read_landed_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """A table written batch by batch, columns merged across batches; None before the first batch."""
    if not _folders(spark, table_path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(table_path).drop("batch")


# -- change log to current table ---------------------------------------------


def _folders(spark: SparkSession, table_path: str) -> list[str]:
    """Names of the complete folders under ``table_path`` (those with _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = fs.listStatus(root) if fs.exists(root) else []
    paths = [status.getPath() for status in held]
    return [p.getName() for p in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def _committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Batch ids of the complete versions under ``table_path``."""
    return sorted(int(name[2:]) for name in _folders(spark, table_path) if name.startswith("v="))


def read_current_version(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None before the first."""
    versions = _committed_versions(spark, table_path)
    return spark.read.parquet(f"{table_path}/v={versions[-1]}") if versions else None


def start_apply_changes(spark: SparkSession, base: DataFrame, source: str, table_path: str,
                        checkpoint: str, available_now: bool = True, wait: bool = True,
                        file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current positions table up to date from the change stream.

    The stream keeps, per key, the change with the greatest log position seen
    so far (a ``max_by`` aggregation whose state is checkpointed), so an older
    change arriving late never undoes a newer one, deletes included. Each
    micro-batch emits only the keys whose latest change moved and merges them
    into the table: the new version is the previous one without those keys
    plus their rows that are not deletes, written to ``v=<batch id>``. A
    replayed batch rebuilds the same version from the same predecessor, so a
    restart neither loses nor reapplies a batch. Readers take the newest
    complete version (``read_current_version``).
    """
    changes = position_changes(read_topic(spark, source, streaming=True, file_glob=file_glob,
                                          max_files_per_trigger=max_files_per_trigger))
    latest = changes.groupBy("position_id").agg(
        F.max_by(F.struct("op", "after"), F.col("lsn")).alias("w")
    )
    base_rows = positions_base(base)

    def merge(batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in _committed_versions(spark, table_path) if v < batch_id]
        current = spark.read.parquet(f"{table_path}/v={earlier[-1]}") if earlier else base_rows
        touched = batch.select("position_id", F.col("w.op").alias("op"), F.col("w.after").alias("after"))
        kept = current.join(touched.select("position_id"), "position_id", "left_anti")
        present = touched.where(F.col("op") != "d").select(
            *[F.col(f"after.{c}").alias(c) for c in POSITION_COLUMNS]
        )
        kept.select(*POSITION_COLUMNS).unionByName(present).write.mode("overwrite").parquet(
            f"{table_path}/v={batch_id}"
        )

    query = _writer(latest, checkpoint, available_now, "apply_changes").outputMode("update") \
        .foreachBatch(merge).start()
    return _finish(query, wait)


def start_balance_upsert(spark: SparkSession, source: str, table_path: str, checkpoint: str, available_now: bool = True,
                         wait: bool = True, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the table of latest balances per account and currency up to date from the balances topic.

    Each micro-batch is brought to one row per key and merged with the version before it. The newer balance
    wins whichever came first, so late, repeated and replayed records change nothing. Versions are
    read with ``read_current_version``; they keep each balance's place in the topic, which settles ties.
    """
    records = read_topic(spark, source, topics=["ops.balances"], streaming=True, file_glob=file_glob,
                         max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_balances(reported(batch))
        earlier = [v for v in _committed_versions(spark, table_path) if v < batch_id]
        if earlier:
            latest = latest_balances(latest.unionByName(spark.read.parquet(f"{table_path}/v={earlier[-1]}")))
        latest.write.mode("overwrite").parquet(f"{table_path}/v={batch_id}")

    return _finish(_writer(records, checkpoint, available_now, "balance_upsert").foreachBatch(merge).start(), wait)


# -- sheet refreshes ---------------------------------------------------------


def _loads(spark: SparkSession, table_path: str) -> list[tuple[int, int]]:
    """Batch and number of every complete load of a refreshed sheet, in order."""
    return sorted(tuple(map(int, name[5:].split("."))) for name in _folders(spark, table_path) if name.startswith("load="))


def _add_folder(spark: SparkSession, written: str, path: str) -> None:
    """Move a written folder to ``path`` and mark it complete; what an interrupted move left there is set aside."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(written), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{written}.interrupted"))
    if not fs.rename(source, target):
        raise OSError(f"{written} can't be moved to {path}")
    fs.create(jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")).close()


def read_refreshed_sheet(spark: SparkSession, table_path: str, append: bool = False) -> DataFrame | None:
    """The table that a sheet's loads have left: the newest one, or all with ``append``. None before the first."""
    loads = _loads(spark, table_path)
    return spark.read.parquet(*(f"{table_path}/load={a}.{b}" for a, b in (loads if append else loads[-1:]))) if loads else None


def start_sheet_refresh(spark: SparkSession, source: str, sheet_id: str, table_path: str,
                        checkpoint: str, append: bool = False, available_now: bool = True,
                        wait: bool = True, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, every: str = "1 minute") -> StreamingQuery:
    """Refresh one sheet's table from its landed exports, each file loaded once.

    Every accepted export is a load of its own, in (exported_at, export_id) order, in a folder named by its
    batch and place. One job writes the rows of a whole batch, then its loads join the table one after another.
    A batch that is run again after a failure goes on after the loads that the table has, so no export is
    loaded twice. The first accepted export fixes the table's columns for good, and
    a rejected export changes nothing. ``read_refreshed_sheet`` gives the table.
    Without ``available_now`` new exports are looked for at the interval ``every``.
    """
    exports = read_stream(spark, source, file_glob, max_files_per_trigger).where(F.col("sheet_id") == sheet_id)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        loads = _loads(spark, table_path)
        before = [load for load in loads if load[0] < batch_id]
        columns = spark.read.parquet(f"{table_path}/load={before[0][0]}.{before[0][1]}").columns if before else first_columns(batch)
        if columns is None:
            return
        export = next(name for name in map("export{}".format, count()) if name not in columns)
        judged = judge_exports(batch, columns).where(F.col("accepted"))
        judged = judged.withColumn(export, F.coalesce(F.col("export_id").cast("string"), F.lit("none"))).persist()
        order = dict.fromkeys(r[export] for r in judged.orderBy("exported_at", "export_id").select(export).collect())
        written = f"{table_path}/_written"
        spread = judged.repartition(spark.sparkContext.defaultParallelism, export)  # small as they are, each costs a file
        export_rows(spread, columns, keep=(export,)).write.mode("overwrite").partitionBy(export).parquet(written)
        judged.unpersist()
        for k, name in enumerate(order):
            if (batch_id, k) not in loads:
                _add_folder(spark, f"{written}/{export}={name}", f"{table_path}/load={batch_id}.{k}")

    writer = _writer(exports, checkpoint, available_now, "sheet_refresh")
    if not available_now:
        writer = writer.trigger(processingTime=every)
    return _finish(writer.foreachBatch(refresh).start(), wait)


# -- change capture routing ----------------------------------------------------


def start_capture_publish(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                          include=("public.positions", "public.accounts"), prefix: str = "lake",
                          available_now: bool = True, wait: bool = True,
                          file_glob: str | None = None) -> StreamingQuery:
    """Publish the change records of the captured tables to their prefixed topics.

    Each kept record goes, key and value as received, to the landed topic
    ``<prefix>.<schema>.<table>`` (a ``topic=`` folder under ``out_path``),
    with its source partition, offset and time. The file sink's commit log
    makes every record land exactly once across restarts.
    """
    records = read_topic(spark, source, streaming=True, file_glob=file_glob).dropDuplicates(RECORD_ID)
    out = routed_records(records, include, prefix).drop("in_topic", "op", "lsn")
    query = _writer(out, checkpoint, available_now, "capture_publish").format("parquet") \
        .partitionBy("topic").outputMode("append").start(out_path)
    return _finish(query, wait)
