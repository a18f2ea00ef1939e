"""Records that can't be read, and records in an old form, sorted out of the landed topics."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.columns import instant, with_parsed
from tidelake.functions.trades import encode_trade
from tidelake.sources.topics import RECORD_ID

TRADES, CHANGES, CONNECT = "topic_records", "change_events", "connect_records"
NOT_JSON, NOT_OBJECT, BAD_SHAPE = "not_json", "not_object", "bad_shape"


def no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def problem(value: bytes, source: str) -> str | None:
    """The first check that a value of the table ``source`` fails."""
    try:
        found = json.loads(value.decode("utf-8"), parse_constant=no_constant)
    except (ValueError, RecursionError):
        return NOT_JSON
    if not isinstance(found, dict):
        return NOT_OBJECT
    if source == CONNECT and not isinstance(found.get("payload"), dict):
        return BAD_SHAPE
    if source == CHANGES:
        change = found["payload"] if "schema" in found and "payload" in found else found
        if not (isinstance(change, dict) and isinstance(change.get("source"), dict) and isinstance(change.get("op"), str)):
            return BAD_SHAPE
    return None


def surely_readable(root: Column, source: str) -> Column:
    """Whether a value parsed by Spark passes every check; null or false leaves it open."""
    kind = lambda path: F.schema_of_variant(F.variant_get(root, path, "variant"))
    of_object = lambda path: kind(path).startswith("OBJECT")
    if source == CONNECT:
        return of_object("$.payload")
    if source == CHANGES:
        wrapped = kind("$.schema").isNotNull() & kind("$.payload").isNotNull()
        shaped = lambda path: of_object(f"{path}.source") & (kind(f"{path}.op") == "STRING")
        return F.when(wrapped, shaped("$.payload")).otherwise(shaped("$"))
    return of_object("$")


def dead_letters(**tables: DataFrame) -> DataFrame:
    """Every record of the landed ``tables`` whose value can't be read, with the first check it fails.

    ``not_json``: not exactly one standard JSON text in valid UTF-8. ``not_object``: JSON, but no object.
    ``bad_shape``: a record without payload, or a change without source or operation. Spark's own parser
    clears the records that are surely right; only the rest is read again by a strict decoder. Null values
    are no dead letters, and copies of a record count once.
    """
    return reduce(DataFrame.unionByName, (unreadable(records, source) for source, records in tables.items())).distinct()


def unreadable(records: DataFrame, source: str) -> DataFrame:
    text = F.col("value").cast("string")
    # the text's own digest follows it, so text that closes the array early is no valid JSON
    seal = F.md5("value")
    wrapped = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]'))))
    parsed = with_parsed(records.where("value is not null"), wrapped, "w", *RECORD_ID, instant(F.col("timestamp")).alias("timestamp"), "key", "value")
    sealed = (F.size(F.try_variant_get("w", "$", "array<variant>")) == 2) & (F.try_variant_get("w", "$[1]", "string") == seal)
    clear = sealed & surely_readable(F.variant_get("w", "$[0]", "variant"), source)
    open_ = parsed.where(~F.coalesce(clear, F.lit(False))).drop("w")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reasons = pa.array([problem(v, source) for v in batch.column("value").to_pylist()], pa.string())
            yield batch.append_column("reason", reasons).filter(reasons.is_valid())

    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, reason string"
    judged = open_.mapInArrow(judge, schema)
    return judged.select(F.lit(source).alias("source"), *RECORD_ID, "timestamp", "reason", "key", "value")


#: A value as the old producer wrote it: fixed spaces, and a symbol whose quotes are not escaped.
OLD_TRADE = r'\A\{"c":(N), "p":(N), "s":"(.*)", "t":(-?[0-9]+), "v":(N)\}\z'.replace("N", r"-?[0-9]+(?:\.[0-9]+)?")


def old_trades(records: DataFrame, topic: str = "mkt.trades.legacy") -> DataFrame:
    """Distinct records of the old trade topic: their fields, all null where the value isn't in the old form."""
    text = F.col("value").cast("string")
    field = lambda k: F.regexp_extract(text, "(?s)" + OLD_TRADE, k)
    t = field(4).try_cast("long")
    right = F.coalesce(F.is_valid_utf8(text) & F.regexp_like(text, F.lit("(?s)" + OLD_TRADE)) & t.isNotNull(), F.lit(False))
    number = lambda k: F.when(right, field(k).cast("double"))
    return records.where(F.col("topic") == topic).select(
        "partition", "offset", number(1).alias("c"), number(2).alias("p"), F.when(right, field(3)).alias("s"),
        F.when(right, t).alias("t"), number(5).alias("v"), "key", "value", "timestamp",
    ).distinct()


def migrated_records(old: DataFrame, topic: str) -> DataFrame:
    """The readable old trades as records of the new topic: keyed by symbol, as proper JSON."""
    value = encode_trade(F.col("c"), F.col("p"), F.col("s"), F.col("t"), F.col("v"))
    return old.where("s is not null").select(
        F.encode("s", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"), F.lit(topic).alias("topic"), "partition", "offset", "timestamp"
    )
