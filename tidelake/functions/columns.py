"""Column helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, parsed: Column, name: str, *keep: str | Column) -> DataFrame:
    """``df`` reduced to ``keep`` plus ``parsed`` as column ``name``, evaluated once per row.

    A parse bound to an alias is copied into every filter and projection that
    later reads one of its fields (filters are pushed below the projection that
    defines it, and JSON schema pruning splits it per field), so one text can
    be parsed many times. Producing the value from a one-element generator
    makes it an attribute of its own: filters and projections above read the
    parsed value instead of repeating the parse.
    """
    return df.select(*keep, F.explode(F.array(parsed)).alias(name))


def instant(col: Column) -> Column:
    """A stored time as a TIMESTAMP, whatever the session's time zone.

    Times stored without a zone are UTC; a plain cast would read them in the session's zone.
    """
    since = (col - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).cast("interval second").cast("decimal(18,6)")
    utc = F.timestamp_micros((since * 1_000_000).cast("long"))
    return F.when(F.typeof(col) == "timestamp_ntz", utc).otherwise(col.cast("timestamp"))
