"""CSV file bodies split into records, a bounded amount of text at a time.

A sheet export lands as one text value holding the whole file. Splitting it
needs quote-aware scanning (quoted commas, doubled quotes, newlines inside
quotes), which Spark's CSV reader only offers on files, so the split runs in
Python over Arrow batches. Split cells take many times the memory of their text, so a
batch is split and handed on in slices. Everything after it (validation, exploding to
rows, loading) stays in Spark SQL.

Rules: fields separate on commas and records on LF or CRLF; a field that starts
with a double quote runs to the matching closing quote, with ``""`` standing for
one quote; a leading byte-order mark is dropped; a line end at the very end of
the text adds no record; an empty line is a record with one empty cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

RECORDS = T.ArrayType(T.ArrayType(T.StringType()))
SLICE_BYTES = 1 << 20


def split_records(text: str | None) -> list[list[str]] | None:
    """The records of one CSV body; None for a null body, [] for an empty one."""
    if text is None:
        return None
    if text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return []
    records: list[list[str]] = []
    record: list[str] = []
    cell: list[str] = []
    i, n = 0, len(text)
    quoted = False
    while i < n:
        if not (quoted or record or cell):  # a line without quotes is a record
            end = text.find("\n", i)
            if end >= 0 and text.find('"', i, end) < 0:
                records.append(text[i:end].removesuffix("\r").split(","))
                i = end + 1
                continue
        ch = text[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cell.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                cell.append(ch)
            i += 1
            continue
        if ch == '"' and not cell:
            quoted = True
        elif ch == ",":
            record.append("".join(cell))
            cell = []
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            record.append("".join(cell))
            records.append(record)
            record, cell = [], []
            if ch == "\r":
                i += 1
        else:
            cell.append(ch)
        i += 1
    if cell or record or not (text.endswith("\n")):
        record.append("".join(cell))
        records.append(record)
    return records


def _slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most ``SLICE_BYTES`` in their column ``text``, or one longer row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype="int64")
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def with_records(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the records of its CSV body column ``text``, as ARRAY<ARRAY<STRING>> ``name`` in its place."""
    kept = [f for f in df.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField(name, RECORDS)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, batch.schema.get_field_index(text)):
                columns = [part.column(part.schema.get_field_index(f.name)).cast(arrow.field(f.name).type) for f in kept]
                records = [split_records(body) for body in part.column(part.schema.get_field_index(text)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(records, arrow.field(name).type)], names=schema.names)

    return df.mapInArrow(run, schema)
