"""Row-change events of the source database, read and folded into tables.

A change record carries a JSON envelope ``{before, after, source, op, ts_ms}``;
the capture connector may wrap key and value as ``{"schema": ..., "payload": ...}``.
``op`` is ``r`` (snapshot read), ``c``, ``u`` or ``d``; ``source.lsn`` is the
log position of the change and rises with commit order, so the latest state of
a key is the event with the greatest lsn, whatever order events arrive in.

Folding is a single hash aggregation per key with ``max_by(row, lsn)``: Spark
combines it map side, so a hot key costs one partial row per task before the
shuffle and no join against the base table is needed (base rows enter the same
aggregation as events older than every change).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.columns import instant, with_parsed
from tidelake.sources.topics import RECORD_ID, distinct_records

ROW_DECIMAL = T.DecimalType(24, 8)

POSITION_COLUMNS = [
    "position_id", "account_id", "symbol", "side", "qty", "avg_price", "status",
    "opened_at", "updated_at",
]
ACCOUNT_COLUMNS = ["account_id", "owner_name", "email", "tier", "base_ccy", "created_at"]

# How each captured table's row arrives in the JSON: decimals as text, times as
# epoch microseconds.
POSITION_WIRE = T.StructType(
    [
        T.StructField("position_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("qty", T.StringType()),
        T.StructField("avg_price", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("opened_at", T.LongType()),
        T.StructField("updated_at", T.LongType()),
    ]
)
ACCOUNT_WIRE = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("base_ccy", T.StringType()),
        T.StructField("created_at", T.LongType()),
    ]
)

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

def envelope(value: Column, row_wire: T.StructType) -> Column:
    """The change envelope in ``value`` (bytes), with rows in their wire form.

    The text is parsed once against a schema holding both shapes, the bare
    envelope and the ``{schema, payload}`` wrapper around one; a value with
    both wrapper fields stands for its payload.
    """
    fields = [
        T.StructField("before", row_wire),
        T.StructField("after", row_wire),
        T.StructField("source", SOURCE_SCHEMA),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
    both = T.StructType(
        [T.StructField("schema", T.StringType()), T.StructField("payload", T.StructType(fields))]
        + fields
    )
    parsed = F.from_json(value.cast("string"), both)
    bare = F.struct(*[parsed[f.name].alias(f.name) for f in fields])
    return F.when(parsed["schema"].isNotNull() & parsed["payload"].isNotNull(), parsed["payload"]) \
        .otherwise(bare)


def key_field(key: Column, field: str) -> Column:
    """A field of the record key, wrapped or not."""
    text = key.cast("string")
    return F.coalesce(
        F.get_json_object(text, f"$.payload.{field}"), F.get_json_object(text, f"$.{field}")
    ).cast("bigint")


def typed_row(row: Column, wire: T.StructType) -> Column:
    """A wire row with decimals and epoch-microsecond times converted.

    A null row stays null; null fields stay null.
    """
    fields = []
    for f in wire.fields:
        c = row[f.name]
        if f.name in ("qty", "avg_price"):
            c = c.try_cast(ROW_DECIMAL)
        elif f.name.endswith("_at"):
            c = F.timestamp_micros(c)
        fields.append(c.alias(f.name))
    return F.when(row.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def row_struct_type(wire: T.StructType) -> T.StructType:
    """The typed struct of a wire row."""
    out = []
    for f in wire.fields:
        if f.name in ("qty", "avg_price"):
            out.append(T.StructField(f.name, ROW_DECIMAL))
        elif f.name.endswith("_at"):
            out.append(T.StructField(f.name, T.TimestampType()))
        else:
            out.append(f)
    return T.StructType(out)


def read_changes(events: DataFrame, row_wire: T.StructType) -> DataFrame:
    """Readable change records, one per record id; see ``landed_changes``."""
    return distinct_records(landed_changes(events, row_wire))


def landed_changes(events: DataFrame, row_wire: T.StructType) -> DataFrame:
    """Readable change records as often as they were delivered.

    Tombstones and values that are not a change envelope drop out. Columns:
    topic, partition, offset, timestamp, key, op, lsn, tx_id, ts_ms, source_ms, schema_name,
    table_name, before, after (rows typed).
    """
    env = envelope(F.col("value"), row_wire)
    parsed = with_parsed(events.where(F.col("value").isNotNull()), env, "e",
                         *RECORD_ID, "timestamp", "key")
    readable = parsed.where(F.col("e.op").isNotNull())
    return readable.select(
        *RECORD_ID,
        "timestamp",
        "key",
        F.col("e.op").alias("op"),
        F.col("e.source.lsn").alias("lsn"),
        F.col("e.source.txId").alias("tx_id"),
        F.col("e.ts_ms").alias("ts_ms"),
        F.col("e.source.ts_ms").alias("source_ms"),
        F.col("e.source.schema").alias("schema_name"),
        F.col("e.source.table").alias("table_name"),
        typed_row(F.col("e.before"), row_wire).alias("before"),
        typed_row(F.col("e.after"), row_wire).alias("after"),
    )


def table_changes(events: DataFrame, schema: str, table: str, row_wire: T.StructType,
                  key: str) -> DataFrame:
    """Changes of one captured table: key, op, lsn and the typed after row.

    The key comes from ``after``, or from ``before`` for deletes. A change delivered twice is
    there twice: the latest change per key is the same with copies, so they need no shuffle.
    """
    changes = landed_changes(events, row_wire).where(
        (F.col("schema_name") == schema) & (F.col("table_name") == table)
    )
    key_col = F.when(F.col("op") == "d", F.col(f"before.{key}")).otherwise(F.col(f"after.{key}"))
    return changes.select(
        key_col.alias(key), "op", "lsn", "source_ms", "after", *RECORD_ID
    ).where(F.col(key).isNotNull())


def fold(changes: DataFrame, key: str, columns: list[str], base: DataFrame | None = None,
         max_lsn: int | None = None) -> DataFrame:
    """The table after applying ``changes`` (key, op, lsn, after) onto ``base``.

    Per key the change with the greatest lsn wins; a delete winner removes the
    key, any other winner's ``after`` is the row. Keys without changes keep
    their base row. ``max_lsn`` folds only changes at or before that position.
    """
    events = changes
    if max_lsn is not None:
        events = events.where(F.col("lsn") <= F.lit(max_lsn))
    candidates = events.select(key, F.col("lsn"), F.col("op"), F.col("after").alias("row"))
    if base is not None:
        base_rows = base.select(
            key,
            F.lit(-1).cast("bigint").alias("lsn"),
            F.lit("base").alias("op"),
            F.struct(*[_as_typed(base, c) for c in columns]).alias("row"),
        )
        candidates = candidates.unionByName(base_rows)
    latest = candidates.groupBy(key).agg(
        F.max_by(F.struct("op", "row"), F.col("lsn")).alias("w")
    )
    return latest.where(F.col("w.op") != "d").select(*[F.col(f"w.row.{c}").alias(c) for c in columns])


def _as_typed(base: DataFrame, name: str) -> Column:
    dtype = base.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return instant(F.col(name)).alias(name)
    return F.col(name).alias(name)


def positions_base(position_rows: DataFrame) -> DataFrame:
    """The captured positions snapshot with the table's typed columns."""
    return position_rows.select(*[_as_typed(position_rows, c) for c in POSITION_COLUMNS])


def position_changes(events: DataFrame) -> DataFrame:
    return table_changes(events, "public", "positions", POSITION_WIRE, "position_id")


def account_changes(events: DataFrame) -> DataFrame:
    return table_changes(events, "public", "accounts", ACCOUNT_WIRE, "account_id")
