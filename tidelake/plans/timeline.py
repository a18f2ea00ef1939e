"""One audit trail per account, from every captured and landed topic that concerns it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.operators.changes import ACCOUNT_WIRE, POSITION_WIRE, landed_changes
from tidelake.operators.connect import land_topic
from tidelake.operators.ordering import numbered, with_last_before
from tidelake.plans.changes import LSN_RANGE
from tidelake.plans.connect import BALANCES, FILLS, with_columns_of
from tidelake.sources.topics import RECORD_ID

COLUMNS = ["account_id", "at_ms", "kind", "action", "ref_id", *RECORD_ID]


def changes_of(events: DataFrame, name: str, wire: T.StructType, key: str) -> DataFrame:
    """Distinct change records of one captured table, with the account that the record itself names."""
    row = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    own = landed_changes(events, wire).where((F.col("schema_name") == "public") & (F.col("table_name") == name))
    return own.select(
        *RECORD_ID, "lsn", F.col("source_ms").alias("at_ms"), F.col("op").alias("action"), row[key].alias("ref_id"),
        row["account_id"].alias("account_id"),
    ).distinct()


def position_moves(events: DataFrame, position_rows: DataFrame) -> DataFrame:
    """Changes of positions. A delete carries only its key, so its account is that of the state it ended."""
    moves = changes_of(events, "positions", POSITION_WIRE, "position_id")
    base = position_rows.select(F.col("position_id").alias("ref_id"), "account_id", F.lit(-1).cast("long").alias("lsn"), F.lit("base").alias("action"))
    states = moves.unionByName(base, allowMissingColumns=True).withColumn("lsn", F.coalesce("lsn", F.lit(0)))
    given = F.when(F.col("action") != "d", F.col("account_id"))
    states = with_last_before(states, ["ref_id"], "lsn", LSN_RANGE, given, "before").where("topic is not null")
    return states.withColumn("account_id", F.coalesce("account_id", F.when(F.col("action") == "d", F.col("before"))))


def account_timeline(change_events: DataFrame, position_rows: DataFrame, connect_records: DataFrame) -> DataFrame:
    """Every readable record once, numbered within its account in order of time.

    Records of equal time follow topic, partition and offset; records without a time come last. Neither the
    order of arrival nor repeated delivery changes a number.
    """
    landed = lambda topic, schema: with_columns_of(land_topic(connect_records, topic), schema, *RECORD_ID)
    kinds = {
        "position": position_moves(change_events, position_rows),
        "account": changes_of(change_events, "accounts", ACCOUNT_WIRE, "account_id"),
        "fill": landed("ops.fills", FILLS).withColumnsRenamed({"side": "action", "fill_id": "ref_id", "filled_at": "at_ms"}),
        "balance": landed("ops.balances", BALANCES).withColumnRenamed("as_of", "at_ms")
        .withColumns({"action": F.lit(None).cast("string"), "ref_id": F.lit(None).cast("long")}),
    }
    trail = None
    for kind, records in kinds.items():
        own = records.withColumn("kind", F.lit(kind)).select(*COLUMNS)
        trail = own if trail is None else trail.unionByName(own)
    found = numbered(trail, "account_id", [F.asc_nulls_last("at_ms"), *map(F.col, RECORD_ID)], "seq")
    return found.select("account_id", F.col("seq").cast("long").alias("seq"), *COLUMNS[1:])
