"""Audits of the landed trade topic: delivery, loss, lateness and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.columns import instant
from tidelake.functions.trades import PARITY_DECIMAL, TRADE_FIELDS
from tidelake.operators.ordering import with_next
from tidelake.operators.trades import parse_records, typed_trades
from tidelake.sources.topics import RECORD_ID, distinct_records

# Offsets are examined in ranges of this many, so no window ever spans a whole
# topic partition, however many records it holds.
OFFSET_RANGE = 1 << 20
LATE_MS = 60_000
# Largest magnitude DECIMAL(20,16) holds, four integer digits.
PARITY_LIMIT = 10_000


def broker_ms(col: str = "timestamp"):
    """Broker time in epoch milliseconds (times are UTC)."""
    return F.unix_millis(instant(F.col(col)))


def topic_to_table(records: DataFrame, decimal_type=None) -> DataFrame:
    """Every distinct record as a typed trade row, as the ingest table holds it."""
    return typed_trades(records) if decimal_type is None else typed_trades(records, decimal_type)


def parity_trades(records: DataFrame) -> DataFrame:
    """Typed trades under DECIMAL(20,16): four integer digits, larger values lost."""
    return typed_trades(records, PARITY_DECIMAL)


def topic_redeliveries(records: DataFrame) -> DataFrame:
    """Record ids landed in more than one row, with how many times."""
    counts = records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("deliveries"))
    return counts.where(F.col("deliveries") > 1)


def duplicate_trades(records: DataFrame) -> DataFrame:
    """Trade contents sent under more than one offset, with the number of copies."""
    trades = typed_trades(records)
    readable = trades.where(F.greatest(*[F.col(c).isNotNull() for c in TRADE_FIELDS]))
    groups = readable.groupBy(*TRADE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1)


def offset_gaps(records: DataFrame, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Runs of offsets missing between the first and last offset of each topic partition.

    Each present offset is paired with the next one of its topic partition
    (found per range of ``range_size`` offsets, so no task holds a whole topic
    partition); a pair further apart than one is a gap.
    """
    present = records.select(*RECORD_ID).distinct()
    paired = with_next(present, ["topic", "partition"], "offset", range_size, "next")
    gaps = paired.where(F.col("next") > F.col("offset") + 1).select(
        "topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end")
    )
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def late_trades(records: DataFrame, lag_ms_min: int = LATE_MS) -> DataFrame:
    """Records whose broker time is more than ``lag_ms_min`` after their trade time."""
    parsed = parse_records(records, keep=(*RECORD_ID, "timestamp"))
    lag = F.try_subtract(broker_ms(), F.col("t"))  # null where it leaves 64 bits
    late = parsed.where(F.col("t").isNotNull() & (lag > lag_ms_min)).select(
        *RECORD_ID, "s", "t", instant(F.col("timestamp")).alias("broker_ts"),
        lag.alias("lag_ms"),
    )
    return distinct_records(late)


def topic_throughput(records: DataFrame) -> DataFrame:
    """Records and value bytes per topic partition and broker minute."""
    per_record = distinct_records(
        records.select(
            *RECORD_ID,
            F.date_trunc("minute", instant(F.col("timestamp"))).alias("minute"),
            F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )
    return per_record.groupBy("topic", "partition", "minute").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("bytes").alias("value_bytes")
    )


def ingest_quality(records: DataFrame) -> DataFrame:
    """Daily counts of unreadable, missing, zero, overflowing and late values per topic."""
    parsed = parse_records(records, keep=(*RECORD_ID, "timestamp", "value"))
    null_value = F.col("value").isNull()
    unreadable = ~null_value & ~F.greatest(*[F.col(c).isNotNull() for c in TRADE_FIELDS])
    flags = parsed.select(
        *RECORD_ID,
        F.to_date(F.col("timestamp")).alias("day"),
        null_value.alias("null_value"),
        unreadable.alias("unreadable"),
        (F.col("p").isNull() & ~null_value & ~unreadable).alias("no_price"),
        (F.col("p") == 0).alias("zero_price"),
        (F.abs(F.col("p")) >= PARITY_LIMIT).alias("overflow"),
        (F.col("t").isNotNull() & F.coalesce(F.try_subtract(broker_ms(), F.col("t")) > LATE_MS, F.lit(True))).alias("late"),
    )
    per_record = distinct_records(flags)

    def n(flag: str):
        return F.count(F.when(F.col(flag), 1)).alias(f"n_{flag}")

    return per_record.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_records"),
        n("null_value"), n("unreadable"), n("no_price"), n("zero_price"), n("overflow"), n("late"),
    )


# Reference SQL (DuckDB dialect) stating the same results over the landed
# ``topic_records`` table, used to check the queries above.

REDELIVERIES_SQL = """
SELECT topic, "partition", "offset", COUNT(*) AS deliveries
FROM topic_records
GROUP BY topic, "partition", "offset"
HAVING COUNT(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH present AS (
  SELECT DISTINCT topic, "partition", "offset" FROM topic_records
), nexts AS (
  SELECT topic, "partition", "offset",
         LEAD("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM present
)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM nexts
WHERE nxt > "offset" + 1
"""

THROUGHPUT_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_records
)
SELECT topic, "partition", date_trunc('minute', "timestamp") AS minute,
       COUNT(*) AS n_records, SUM(COALESCE(octet_length(value), 0)) AS value_bytes
FROM records
GROUP BY topic, "partition", date_trunc('minute', "timestamp")
"""
