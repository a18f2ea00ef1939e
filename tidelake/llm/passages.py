"""Removal of long repeated passages with suffix arrays.

A string of ``width`` bytes belongs to the smallest hash of the short grams inside it, so
equal strings meet under one key, wherever they stand. Consecutive strings of one key form a
run, and a run's bytes are its context. Only keys that occur in different contexts need a
closer look: their contexts are laid side by side and their suffixes sorted in two stages.
Suffixes smaller than their successors are sorted directly, scanning the buckets of first
bytes puts all others in place, and neighbours in this order with a common prefix of
``width`` bytes are repeats.

Contexts of a key go to one task. A key with very many of them is settled by counting hashes
of its strings instead, which spreads over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.common import CODE_OF_BYTE, PRIME, SLICE_BYTES, map_texts, maybe_among, powers, slices, text_bytes, written

GRAM = 32
LARGE = 4000  # contexts of a key from which its strings are counted by hash
CHUNK = 1 << 20  # bytes of contexts sorted at once
MIX = np.uint64(0xBF58476D1CE4E5B9)


class Hasher:
    """64-bit hashes of any stretch of a byte array."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(data) >= len(self.up):
            n = max(SLICE_BYTES, len(data)) + 1
            self.up, self.down = powers(PRIME, n), powers(pow(PRIME, -1, 2**64), n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODE_OF_BYTE[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[start]
        x = (x ^ (x >> np.uint64(31))) * MIX
        return x ^ (x >> np.uint64(29))

    def each(self, size: int) -> np.ndarray:
        """The hash of every stretch of ``size`` bytes."""
        n = len(self.sums) - size
        x = (self.sums[size:] - self.sums[:n]) * self.down[:n]
        x = (x ^ (x >> np.uint64(31))) * MIX
        return x ^ (x >> np.uint64(29))


def runs_of(hasher: Hasher, data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Text, first string, number of strings, key, context mark and whether the key's gram repeats, for every run."""
    size = width - GRAM + 1
    if len(data) < width:
        return (np.zeros(0, np.int64),) * 6
    hasher.load(data)
    grams = hasher.each(GRAM)
    low, span = grams, 1
    while 2 * span <= size:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[: len(grams) - size + 1], low[size - span :])
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    valid = np.zeros(len(data) + 1, np.int8)
    np.add.at(valid, bounds[:-1], (counts > 0).astype(np.int8))
    np.add.at(valid, (bounds[:-1] + counts), -(counts > 0).astype(np.int8))
    valid = np.cumsum(valid[:-1])[: len(low)] > 0
    new = valid.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~valid[:-1]
    begins = bounds[:-1][counts > 0]
    new[begins] = True
    start = np.flatnonzero(new)
    doc = np.searchsorted(bounds, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(low)), (bounds[:-1] + counts)[doc])
    # long runs, as in text of a short period, are cut into pieces
    pieces = -(-(end - start) // width)
    first = np.repeat(start, pieces) + width * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    doc, end = np.repeat(doc, pieces), np.minimum(first + width, np.repeat(end, pieces))
    key = low[first]
    # does the smallest gram stand in the context more than once?
    values = np.unique(key)
    spots = np.flatnonzero(grams <= (values[-1] if len(values) else 0))
    rank = np.minimum(np.searchsorted(values, grams[spots]), len(values) - 1)
    hit = values[rank] == grams[spots]
    place = np.sort(rank[hit] * (len(data) + 1) + spots[hit])
    base = np.searchsorted(values, key) * (len(data) + 1)
    again = np.searchsorted(place, base + end + size - 1) - np.searchsorted(place, base + first) > 1
    mark = hasher.of(first, end + width - 1)
    return doc, first - bounds[doc], end - first, key.view(np.int64), mark.view(np.int64), again


def names(text: np.ndarray, rounds: int = 4) -> tuple[np.ndarray, int]:
    """A number for the next bytes at every position, in their order, and how many bytes it covers."""
    n, size = len(text), 7
    padded = np.concatenate([text, np.zeros(size, text.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for k in range(size):
        key = key * 257 + padded[k : k + n]
    for step in range(rounds + 1):
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if step < rounds:
            key = rank * (n + 1)
            key[: n - size] += rank[size:]
            size *= 2
    return rank, size


def two_stage_order(text: np.ndarray, name: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Suffixes in the order of the bytes that ``name`` covers at ``offsets``.

    Those smaller than their successor are sorted directly; each of the others follows from the
    place of its successor, bucket by bucket.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    small = np.zeros(n, bool)
    after = np.searchsorted(change, np.arange(n))
    inside = after < len(change)
    turn = change[after[inside]]
    small[np.flatnonzero(inside)] = text[turn] < text[turn + 1]

    direct = np.flatnonzero(small)
    padded = np.concatenate([name, np.zeros(offsets[-1] + 1, np.int64)])
    direct = direct[np.lexsort([padded[direct + o] for o in reversed(offsets)])]
    edges = np.searchsorted(text[direct], np.arange(258))
    heads: list[list[np.ndarray]] = [[] for _ in range(257)]
    heads[text[n - 1]].append(np.array([n - 1]))
    out = []
    for c in np.unique(text).tolist():
        wave = np.concatenate(heads[c]) if heads[c] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == c]
        bucket.append(direct[edges[c] : edges[c + 1]])
        full = np.concatenate(bucket)
        out.append(full)
        before = full[full > 0] - 1
        before = before[text[before] > c]
        if len(before):
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            symbols, at = np.unique(text[before], return_index=True)
            for symbol, part in zip(symbols.tolist(), np.split(before, at[1:])):
                heads[symbol].append(part)
    return np.concatenate(out)


def repeated_strings(contexts: list[bytes], width: int) -> list[np.ndarray]:
    """For each context, which of its strings of ``width`` bytes stand in the contexts more than once."""
    sizes = np.array([len(c) for c in contexts])
    text = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.uint16) + 1
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 0
    name, covered = names(text, max(0, min(4, (width // 7).bit_length() - 1)))
    offsets = sorted({*range(0, width - covered + 1, covered), width - covered})
    order = two_stage_order(text, name, offsets)
    padded = np.concatenate([name, np.zeros(width, np.int64)])
    same = np.ones(len(order) - 1, bool)
    for o in offsets:
        there = padded[order + o]
        same &= there[1:] == there[:-1]
    twice = np.zeros(len(text), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return [twice[e - n : e - width + 1] for e, n in zip(ends, sizes)]


def stretches(flags: np.ndarray) -> list[dict[str, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": a, "last": b - 1} for a, b in edge.reshape(-1, 2).tolist()]


def remove_repeats(
    docs: DataFrame, text: str = "text", width: int = 400, digests: bool = False
) -> DataFrame:
    """``docs`` without the bytes of strings that occur more than once in the whole table.

    A byte goes if a string of ``width`` UTF-8 bytes that covers it also starts anywhere else, in another
    document or in the same one; all strings are judged on the input. Adds ``n_bytes``, ``n_removed``,
    ``n_spans`` (stretches removed) and ``kept`` (binary, as a cut may split a character), with
    ``digests`` ``kept_sha256`` instead, without the text. These columns replace input columns of the same
    names. Null text is empty; repeated rows are repeats of each other.
    """
    columns = docs.columns
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns({text: body, "_tag_a": F.xxhash64(body), "_tag_b": F.xxhash64(F.lit("text"), body)})
    tags = ["_tag_a", "_tag_b"]

    def cut():
        hasher = Hasher()

        def compute(part: pa.RecordBatch) -> dict[str, object]:
            data, bounds = text_bytes(part.column(part.schema.get_field_index(text)))
            doc, *found = runs_of(hasher, data, bounds, width)
            at = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)), pa.int32())
            fields = ["start", "count", "key", "mark", "again"]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
            values = pa.StructArray.from_arrays([pa.array(f, k) if len(f) else pa.array([], k) for f, k in zip(found, kinds)], fields)
            return {"runs": pa.ListArray.from_arrays(at, values)}

        return compute

    run = "runs array<struct<start: int, count: int, key: long, mark: long, again: boolean>>"
    long = docs.where(F.octet_length(text) >= width).select(*tags, text)
    runs = written(map_texts(long, text, run, cut, (text,)).select(*tags, F.inline("runs")), "passage_runs")

    # one context for each (key, mark), with the text to take it from
    contexts = runs.groupBy("key", "mark").agg(
        F.count("*").alias("copies"), F.max("again").alias("again"), F.max("count").alias("count"),
        F.min(F.struct(*tags, "start")).alias("at"),
    )
    contexts = written(contexts.select("key", "mark", "copies", "again", "count", "at.*"), "passage_contexts")
    whole = contexts.where("copies > 1").select("key", "mark", F.array(F.struct(F.lit(0).alias("first"), (F.col("count") - 1).alias("last"))).alias("strings"))
    keys = contexts.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("any")).where("n > 1 or any").select("key", "n")
    asked = contexts.join(keys, "key").groupBy(*tags).agg(
        F.collect_list(F.struct("key", "mark", "start", "count", (F.col("n") > LARGE).alias("large"))).alias("asked")
    )
    # copies of a text are equal, so any one of them will do
    held = maybe_among(docs.where(F.octet_length(text) >= width).select(*tags, text), asked, *tags).where("_maybe")
    one = held.drop("_maybe").join(asked, tags)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = Hasher(), set()
        for batch in batches:
            for part in slices(batch, text):
                rows = []
                for a, b, body, asked in zip(*(c.to_pylist() for c in part.columns)):
                    if (a, b) in seen:
                        continue
                    seen = {(a, b)}  # copies follow each other
                    raw = body.encode()
                    if any(x["large"] for x in asked):
                        hasher.load(np.frombuffer(raw, np.uint8))
                    for x in asked:
                        s, n = x["start"], x["count"]
                        hashes = hasher.of(np.arange(s, s + n), np.arange(s, s + n) + width).view(np.int64) if x["large"] else None
                        rows.append((x["key"], x["mark"], None if x["large"] else raw[s : s + n - 1 + width], hashes))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "mark", "context", "hashes"])

    laid = one.sortWithinPartitions(*tags).mapInArrow(fetch, "key long, mark long, context binary, hashes array<long>")
    laid = written(laid, "passage_texts")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(rows: list[tuple]) -> pa.RecordBatch:
            found = [stretches(f) for f in repeated_strings([r[2] for r in rows], width)] if rows else []
            rows = [(r[0], r[1], f) for r, f in zip(rows, found) if f]
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), kind))]
            return pa.RecordBatch.from_arrays(columns, ["key", "mark", "strings"])

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= CHUNK and row[0] != rows[-1][0]:
                    yield done(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        yield done(rows)

    strings = "strings array<struct<first: int, last: int>>"
    small = laid.where("context is not null").select("key", "mark", "context").repartition("key").sortWithinPartitions("key")
    sorted_out = small.mapInArrow(sort, f"key long, mark long, {strings}")
    each = laid.where("hashes is not null").select("key", "mark", F.posexplode("hashes").alias("at", "hash"))
    twice = each.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    counted = each.join(twice, "hash").groupBy("key", "mark").agg(F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("strings"))
    repeats = whole.unionByName(sorted_out).unionByName(counted)

    spans = runs.join(repeats, ["key", "mark"]).select(*tags, "start", F.inline("strings")).groupBy(*tags).agg(
        F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("_strings")
    )

    def remove():
        def compute(part: pa.RecordBatch) -> dict[str, object]:
            data, bounds = text_bytes(part.column(part.schema.get_field_index(text)))
            found = part.column(part.schema.get_field_index("_strings"))
            kept, removed, n_spans = [], [], []
            for i, strings in enumerate(found.to_pylist()):
                own = data[bounds[i] : bounds[i + 1]]
                depth = np.zeros(len(own) + 1, np.int64)
                for s in strings or ():
                    depth[s["first"]] += 1
                    depth[s["last"] + width] -= 1
                gone = np.cumsum(depth[:-1]) > 0
                kept.append(own[~gone].tobytes())
                removed.append(int(gone.sum()))
                n_spans.append(len(stretches(gone)))
            out = {"n_bytes": np.diff(bounds), "n_removed": removed, "n_spans": n_spans}
            return out | ({"kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]} if digests else {"kept": kept})

        return compute

    fields = "n_bytes long, n_removed long, n_spans long, " + ("kept_sha256 string" if digests else "kept binary")
    spans = written(spans, "passage_spans")
    marked = maybe_among(docs, spans, *tags)
    untouched = marked.where("not _maybe").withColumn("_strings", F.lit(None).cast(spans.schema["_strings"].dataType))
    joined = marked.where("_maybe").join(spans, tags, "left").unionByName(untouched).select(*columns, "_strings")
    return map_texts(joined, text, fields, remove, ("_strings", text) if digests else ("_strings",))
