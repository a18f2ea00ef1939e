"""Trade codecs: the JSON trade ``{c, p, s, t, v}`` in and out of typed columns.

c is the trade condition, p the price, s the symbol (``EXCH:BASEQUOTE``), t the
trade time in epoch milliseconds and v the volume.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DECIMAL = T.DecimalType(38, 16)
# The table type the deployed consumer declares: four integer digits only.
PARITY_DECIMAL = T.DecimalType(20, 16)
# Prices and volumes of analysed trades.
TRADE_DECIMAL = T.DecimalType(18, 8)

TRADE_FIELDS = ["c", "p", "s", "t", "v"]


def trade_schema(decimal_type: T.DecimalType = DEFAULT_DECIMAL) -> T.StructType:
    return T.StructType(
        [
            T.StructField("c", decimal_type),
            T.StructField("p", decimal_type),
            T.StructField("s", T.StringType()),
            T.StructField("t", T.LongType()),
            T.StructField("v", decimal_type),
        ]
    )


def decode_value(value: Column) -> Column:
    """Record bytes read as UTF-8 text."""
    return value.cast("string")


def parse_trade(text: Column, decimal_type: T.DecimalType = DEFAULT_DECIMAL) -> Column:
    """Permissive typed parse of one JSON trade object.

    Field names are case-sensitive and unknown fields are ignored. Numbers, or
    strings holding numbers, round half-up to the decimal's scale; a value that
    is absent, non-numeric or too large for the type is null while the other
    fields are kept. ``t`` must be a JSON integer. Text that is not one whole
    JSON object (empty, cut off, an array) yields null in every field.
    """
    return F.from_json(text, trade_schema(decimal_type), {"mode": "PERMISSIVE"})


def default_numbers(df, cols=("c", "p", "v")):
    """Replace null numbers with 0, as the feed producer does before publishing."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )


def encode_trade(c: Column, p: Column, s: Column, t: Column, v: Column) -> Column:
    """Flat JSON text of a trade, fields in the order c, p, s, t, v."""
    return F.to_json(
        F.struct(c.alias("c"), p.alias("p"), s.alias("s"), t.alias("t"), v.alias("v"))
    )
