"""Self-describing JSON records: ``{"schema": ..., "payload": ...}`` in and out.

Each record carries its own schema, a struct whose ``fields`` list every
payload field with its type (``int64``, ``double``, ``string``). A topic's
table takes the union of the fields its records declare, so a field added
later becomes a nullable column and older rows hold null there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.columns import instant, with_parsed
from tidelake.sources.topics import RECORD_ID, distinct_records

FIELD_TYPES = {"int64": T.LongType(), "int32": T.IntegerType(), "double": T.DoubleType(),
               "float": T.DoubleType(), "string": T.StringType(), "boolean": T.BooleanType()}

_ENVELOPE = T.StructType(
    [
        T.StructField(
            "schema",
            T.StructType(
                [
                    T.StructField(
                        "fields",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("optional", T.BooleanType()),
                                    T.StructField("field", T.StringType()),
                                ]
                            )
                        ),
                    ),
                    T.StructField("name", T.StringType()),
                ]
            ),
        ),
        T.StructField("payload", T.StringType()),
    ]
)


def read_envelopes(records: DataFrame) -> DataFrame:
    """Readable records, one per record id: ids, timestamp, fields, payload text.

    Null values and values that are not a readable envelope drop out.
    """
    env = F.from_json(F.col("value").cast("string"), _ENVELOPE)
    parsed = with_parsed(records.where(F.col("value").isNotNull()), env, "e", *RECORD_ID, "timestamp")
    readable = parsed.where(
        F.col("e.schema.fields").isNotNull()
        & F.col("e.payload").isNotNull()
        & F.coalesce(F.col("e.payload").startswith("{"), F.lit(False))
    )
    return distinct_records(
        readable.select(
            *RECORD_ID, "timestamp",
            F.col("e.schema.fields").alias("fields"),
            F.col("e.payload").alias("payload"),
        )
    )


def topic_fields(envelopes: DataFrame) -> list[tuple[str, str]]:
    """The (field, type) pairs the records declare, in first-declared order.

    One row per distinct schema reaches the driver: a handful per topic.
    """
    schemas = envelopes.select("fields").distinct().collect()
    seen: dict[str, str] = {}
    for row in sorted(schemas, key=lambda r: len(r["fields"])):
        for f in row["fields"]:
            seen.setdefault(f["field"], f["type"])
    return list(seen.items())


def typed_payload(envelopes: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Payloads as typed columns; a field the record's schema lacks is null."""
    schema = T.StructType([T.StructField(n, FIELD_TYPES.get(t, T.StringType())) for n, t in fields])
    payload = F.from_json(F.col("payload"), schema)
    declared = F.transform(F.col("fields"), lambda f: f["field"])
    return envelopes.select(
        *RECORD_ID, "timestamp",
        *[F.when(F.array_contains(declared, n), payload[n]).alias(n) for n, _ in fields],
    )


def land_topic(records: DataFrame, topic: str) -> DataFrame:
    """The lake table of one topic: every readable record once, typed by its schema."""
    envelopes = read_envelopes(records.where(F.col("topic") == topic))
    return typed_payload(envelopes, topic_fields(envelopes))


def _connect_type(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return "int64"
    if isinstance(dtype, T.DoubleType):
        return "double"
    return "string"


def wrap_rows(df: DataFrame, key: list[str], name: str, optional: set[str] = frozenset()) -> DataFrame:
    """Rows as ``{schema, payload}`` JSON key and value texts.

    Decimals travel as decimal strings and timestamps as epoch microseconds,
    so a reader typing the payload by its schema gets the row back. Nulls are
    written, never omitted.
    """
    def wire(f: T.StructField) -> tuple[Column, str]:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            return c.cast("string").alias(f.name), "string"
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            return F.unix_micros(instant(c)).alias(f.name), "int64"
        return c.alias(f.name), _connect_type(f.dataType)

    def envelope(fields: list[T.StructField], suffix: str) -> Column:
        wired = [wire(f) for f in fields]
        schema = F.struct(
            F.lit("struct").alias("type"),
            F.array(*[
                F.struct(F.lit(t).alias("type"), F.lit(f.name in optional).alias("optional"),
                         F.lit(f.name).alias("field"))
                for f, (_, t) in zip(fields, wired)
            ]).alias("fields"),
            F.lit(False).alias("optional"),
            F.lit(f"{name}.{suffix}").alias("name"),
        )
        payload = F.struct(*[c for c, _ in wired])
        return F.to_json(F.struct(schema.alias("schema"), payload.alias("payload")),
                         {"ignoreNullFields": "false"})

    key_fields = [df.schema[k] for k in key]
    return df.select(
        *key,
        envelope(key_fields, "Key").alias("key"),
        envelope(list(df.schema.fields), "Value").alias("value"),
    )
