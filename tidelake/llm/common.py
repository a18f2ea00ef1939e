"""Pieces shared by the corpus operators: Arrow text buffers and written intermediate tables.

Operators written as Arrow batch functions read the bytes of a text column in
place. A batch is cut into slices of bounded text size first, so memory does not
depend on how long the documents of a batch are.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidelake.workspace import new_location

SLICE_BYTES = 1 << 20
BITMAP = 1 << 24


def written(df: DataFrame, name: str, *by: str) -> DataFrame:
    """``df`` written to the shared folder, in folders by ``by``, and read back: its lineage ends there."""
    path = new_location(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_among(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``df`` with ``_maybe``: false only where no row of ``keys`` has the same ``columns``.

    The keys are folded into a bitmap of ``BITMAP`` bits, so what is broadcast has a fixed bound
    (4 MB). Rows that are surely not wanted then need no shuffle; a full bitmap spares none.
    """
    spot = F.pmod(F.xxhash64(*columns), F.lit(BITMAP))
    word, bit = F.floor(spot / 64).cast("int"), (spot % 64).cast("int")
    bits = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bits"))
    bits = bits.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    found = df.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    return found.withColumn("_maybe", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 row offsets; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most ``most`` text bytes, or one longer row."""
    _, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def give_back_memory() -> None:
    """Hand freed memory back to the system: Spark reuses workers, which would carry it into later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_texts(
    df: DataFrame,
    text: str,
    fields: str,
    make: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` with computed columns, without ``drop``; a computed column replaces its namesake.

    ``make`` runs once per task and returns the function that computes the columns
    of one slice of rows, in row order.
    """
    added = T._parse_datatype_string(fields)
    keep = [f for f in df.schema.fields if f.name not in {*added.names, *drop}]
    schema = T.StructType(keep + added.fields)
    kept, arrow = [f.name for f in keep], to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, text):
                new = compute(part)
                columns = [part.column(part.schema.get_field_index(n)).cast(arrow.field(n).type) for n in kept]
                columns += [pa.array(new[n], arrow.field(n).type) for n in added.names]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added.names])
        del compute
        give_back_memory()

    return df.mapInArrow(run, schema)


FOLD = np.arange(256)
FOLD[65:91] += 32
CODE_OF_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
CODE = CODE_OF_BYTE[FOLD]
PRIME = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Words of texts, runs of the bytes where ``inside`` holds, as 64-bit hashes; A-Z count as a-z."""

    def __init__(self, inside: np.ndarray):
        self.inside = inside
        self.grow(SLICE_BYTES + 1)

    def grow(self, n: int) -> None:
        self.up, self.down = powers(PRIME, n), powers(pow(PRIME, -1, 2**64), n)

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and the n + 1 word offsets of the texts."""
        if len(data) > len(self.up):
            self.grow(len(data))
        inside = self.inside[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edge = bounds[:-1][bounds[:-1] < len(data)]
        first[edge] = inside[edge]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
        total = np.add.reduceat(np.where(inside, CODE[data] * self.up[: len(data)], np.uint64(0)), starts)
        return total * self.down[starts], np.searchsorted(starts, bounds)
