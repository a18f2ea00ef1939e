"""Next values and row numbers within a group, without a window over the whole group.

A window partitioned by a key sends all of that key's rows to one task; when
one key carries a large share of the data that task holds it all. Here the
ordering values are cut into fixed-width ranges: the next value inside a range
comes from a window over (key, range), and for the last row of a range from a
second window over one summary row (the smallest value) per non-empty range of
the key, which is a table far smaller than the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.operators.trades import floor_to
from tidelake.workspace import ensure_checkpoint_dir


def with_next(df: DataFrame, keys: Sequence[str], order: str, width: int, name: str) -> DataFrame:
    """``df`` with column ``name``: the next larger ``order`` value among rows of equal ``keys``.

    Null for the last row of a key. ``order`` values are distinct within a key.
    """
    bucketed = df.withColumn("_range", F.floor(F.col(order) / width).cast("bigint"))
    in_range = Window.partitionBy(*keys, "_range").orderBy(order)
    inner = bucketed.withColumn("_next_in", F.lead(order).over(in_range))
    firsts = bucketed.groupBy(*keys, "_range").agg(F.min(order).alias("_lo"))
    across = Window.partitionBy(*keys).orderBy("_range")
    links = firsts.withColumn("_next_lo", F.lead("_lo").over(across)).select(*keys, "_range", "_next_lo")
    joined = inner.join(links, [*keys, "_range"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_next_in"), F.col("_next_lo"))).drop(
        "_range", "_next_in", "_next_lo"
    )


def with_last_before(df: DataFrame, keys: Sequence[str], order: str, width: int, value: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the latest ``value`` that isn't null among earlier rows of equal ``keys``.

    Null where there is none, or where a key is null. ``order`` is a whole number, distinct within a key.
    """
    ranged = df.withColumn("_range", F.coalesce(floor_to(F.col(order), width), order)).withColumn("_value", value)

    def last(place: str, window: Window) -> Column:
        return F.last(place, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    newest = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(order))).alias("_newest")
    ranges = ranged.groupBy(*keys, "_range").agg(newest)
    ranges = ranges.select(*keys, "_range", last("_newest", Window.partitionBy(*keys).orderBy("_range")).alias("_before"))
    inner = ranged.withColumn("_inside", last("_value", Window.partitionBy(*keys, "_range").orderBy(order)))
    joined = inner.join(ranges, [*keys, "_range"], "left")
    return joined.withColumn(name, F.coalesce("_inside", "_before")).drop("_range", "_value", "_inside", "_before")


def numbered(df: DataFrame, key: str, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with column ``name``: 1, 2, 3 and so on among rows of equal ``key``, nulls being equal too.

    Rows are range-partitioned on key and order, so a key that holds most rows spans many tasks. Each
    part numbers its own rows, and starts from the rows of its key in the parts before it. The sorted rows are
    checkpointed: where a part begins must not change between the two steps.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(F.asc_nulls_first(key), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    inner = ranged.withColumn("_no", F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order)))
    sizes = ranged.groupBy(key, "_part").count()
    before = F.sum("count").over(Window.partitionBy(key).orderBy("_part")) - F.col("count")
    starts = sizes.select(F.col(key).alias("_key"), F.col("_part").alias("_own"), before.alias("_before"))
    found = inner.join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_own")))
    return found.withColumn(name, F.col("_before") + F.col("_no")).drop("_part", "_no", "_key", "_own", "_before")
