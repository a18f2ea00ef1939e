"""From landed trade records to typed trade rows.

``typed_trades`` is the table the ingest job writes: one row per record, every
record kept. ``clean_trades`` is the input of the analytics: one row per
distinct record with a symbol and a time, prices and volumes rounded half-up to
DECIMAL(18,8), and a positive price (defaulted and unreadable prices drop out).

Parsing and filtering happen before the de-duplication, so the only shuffle
carries a handful of narrow columns rather than the raw JSON, and map-side
partial aggregation removes copies that land in the same file split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.trades import (
    DEFAULT_DECIMAL,
    TRADE_DECIMAL,
    TRADE_FIELDS,
    decode_value,
    parse_trade,
)
from tidelake.functions.columns import with_parsed
from tidelake.sources.topics import RECORD_ID, distinct_records

# Epoch milliseconds of the first and last instant of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def parse_records(records: DataFrame, decimal_type: T.DecimalType = DEFAULT_DECIMAL,
                  keep=("topic", "partition", "offset")) -> DataFrame:
    """Each record's value parsed to c, p, s, t, v, beside the columns in ``keep``."""
    trade = parse_trade(decode_value(F.col("value")), decimal_type)
    parsed = with_parsed(records, trade, "trade", *keep)
    return parsed.select(*keep, *[F.col(f"trade.{f}").alias(f) for f in TRADE_FIELDS])


def typed_trades(records: DataFrame, decimal_type: T.DecimalType = DEFAULT_DECIMAL) -> DataFrame:
    """One typed trade row per distinct record; equal trades at other offsets stay."""
    return distinct_records(parse_records(records, decimal_type)).select(*TRADE_FIELDS)


def clean_trades(records: DataFrame, *keep: str) -> DataFrame:
    """Analysable trades: s, t, p, v with p and v as DECIMAL(18,8) and p > 0, then the record's ``keep``."""
    parsed = parse_records(records, keep=(*RECORD_ID, *keep))
    rounded = parsed.select(
        *RECORD_ID,
        *keep,
        "s",
        "t",
        F.col("p").try_cast(TRADE_DECIMAL).alias("p"),
        F.col("v").try_cast(TRADE_DECIMAL).alias("v"),
    ).where(F.col("s").isNotNull() & F.col("t").isNotNull() & (F.col("p") > 0))
    return distinct_records(rounded).select("s", "t", "p", "v", *keep)


def notional(p, v):
    """Exact p·v of two DECIMAL(18,8) values, as DECIMAL(37,16)."""
    return p * v


def exact_product_8(p, v):
    """p·v rounded half-up to 8 decimals, for decimals of up to 16 decimals.

    Spark keeps 6 decimals of so wide a product, and rounds to them once, from all digits. The
    product of 100·p and v therefore holds 8 decimals of p·v, and is moved back by two places.
    Null if either is null, if p reaches 10^20 or the product 10^27.
    """
    hundredfold = p.try_cast(T.DecimalType(36, 16)) * F.lit(100).cast(T.DecimalType(3, 0))
    product = F.try_multiply(hundredfold, v.cast(T.DecimalType(38, 16)))
    return (product.try_cast(T.DecimalType(35, 6)) * F.lit("0.01").cast(T.DecimalType(2, 2))).cast(T.DecimalType(38, 8))


def time_price_key(t, p):
    """One DECIMAL(38,0) that orders trades by (t, p): t · 10^18 + p · 10^8.

    p is a positive DECIMAL(18,8), so its unscaled value stays below 10^18 and
    the key sorts exactly as the pair. A fixed-width key keeps ``min_by`` and
    ``max_by`` in Spark's hash aggregation, where a struct would force a sort.
    """
    wide = T.DecimalType(38, 0)
    return t.cast(wide) * F.lit(10**18).cast(wide) + (p * F.lit(10**8)).cast(wide)


def floor_to(col, width_ms: int):
    """Start of the ``width_ms`` bucket holding epoch-millisecond ``col``; null if it leaves 64 bits."""
    return F.try_subtract(col, F.pmod(col, F.lit(width_ms)))


def epoch_ms_to_timestamp(col):
    """Epoch milliseconds as a TIMESTAMP instant; null outside the years 1 to 9999."""
    return F.when(col.between(FIRST_MS, LAST_MS), F.timestamp_millis(col))
