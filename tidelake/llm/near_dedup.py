"""Near-duplicate documents: MinHash bands, odd sketches and exact confirmation.

Each document's shingle set is sampled by MinHash. Bands of samples bring similar
documents together, and the samples folded into a parity bitmap (an odd sketch)
estimate a pair's similarity from the population count of the XOR, which spares most
false pairs. Every link is confirmed on the full sets.

Pairs stay few in large groups: documents of equal sets are one class, and the members of
a band are first compared with its smallest document only. Further pairs are compared
only where a band still holds several components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.common import WordHasher, give_back_memory, map_texts, maybe_among, slices, text_bytes, written
from tidelake.llm.components import connected_components

WORDS = 5
ROWS, BANDS = 4, 36
SAMPLES = ROWS * BANDS
SKETCH = 512  # bits
MARGIN = 0.25  # below the threshold, by which an estimate may be off
STREAM = 500  # documents compared with one copy of their hub
CELLS = 1024  # parts that the documents of one set are dealt into

INSIDE = np.ones(256, bool)
INSIDE[[32, *range(9, 14)]] = False
MIX = np.uint64(0xBF58476D1CE4E5B9)
DRAW = np.random.default_rng(11)
FLIP = DRAW.integers(0, 2**63, SAMPLES, np.uint64)
TIMES = DRAW.integers(0, 2**63, SAMPLES, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


class Shingles:
    """Sets of hashed word sequences of texts."""

    def __init__(self):
        self.hasher = WordHasher(INSIDE)

    def sets(self, column: pa.Array) -> list[np.ndarray]:
        """The sorted distinct shingles of every text; one for all words of a short text."""
        words, at = self.hasher.words(*text_bytes(column))
        rolled = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS if len(rolled) else 0):
            rolled = mixed(rolled * MIX + words[k : k + len(rolled)])
        out = []
        for a, b in zip(at.tolist(), at[1:].tolist()):
            if b - a >= WORDS:
                out.append(np.unique(rolled[a : b - WORDS + 1]))
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for word in words[a:b]:
                    whole = mixed(whole * MIX + word)
                out.append(whole)
            else:
                out.append(np.zeros(0, np.uint64))
        return out


def mark(shingles: np.ndarray) -> tuple[int, int]:
    """Two numbers that equal sets share."""
    return int(shingles.sum().view(np.int64)), int(np.bitwise_xor.reduce(mixed(shingles)).view(np.int64))


def samples(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set."""
    low = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for a in range(0, len(shingles), 512):
        np.minimum(low, ((shingles[a : a + 512, None] ^ FLIP) * TIMES).min(0), out=low)
    return low


def banded(low: np.ndarray) -> np.ndarray:
    """One number for each band of samples."""
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mixed(key * MIX + low[k::ROWS])
    return key.view(np.int64)


def parity(values: np.ndarray) -> np.ndarray:
    """An odd sketch: every value flips one bit of a bitmap."""
    bit = mixed(values) % np.uint64(SKETCH)
    return np.packbits((np.bincount(bit.astype(np.int64), minlength=SKETCH) & 1).astype(np.uint8)).view(np.int64)


def sketched(shingles: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The odd sketches of the samples and of the set itself.

    The first estimates similarity at any size. Two of the second kind never differ in more
    bits than the sets do in members, which settles small sets without any doubt.
    """
    return np.concatenate([parity(low + np.arange(SAMPLES, dtype=np.uint64)), parity(shingles)])


def most_flips(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ on average."""
    return math.ceil(SKETCH / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH)))


LONGS = SKETCH // 64
BITS = [f"{kind}{k}" for kind in ("sample", "set") for k in range(LONGS)]


def maybe_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches leave it open that two sets are similar enough.

    The sets' columns are ``n`` and those in ``BITS``, after the prefixes ``a`` and ``b``.
    """
    differ = [F.bit_count(F.col(a + x).bitwiseXOR(F.col(b + x))) for x in BITS]
    samples, members = (reduce(Column.__add__, differ[i : i + LONGS]) for i in (0, LONGS))
    n, m = F.col(a + "n"), F.col(b + "n")
    sized = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    return sized & ((100 + percent) * members <= (100 - percent) * (n + m)) & (samples <= most_flips(percent / 100 - MARGIN))


def signatures(docs: DataFrame, text: str) -> DataFrame:
    def make():
        shingles = Shingles()

        def compute(part: pa.RecordBatch) -> dict[str, object]:
            sets = shingles.sets(part.column(part.schema.get_field_index(text)))
            low = [samples(s) if len(s) else None for s in sets]
            marks = [mark(s) if len(s) else (None, None) for s in sets]
            return {
                "n_shingles": [len(s) for s in sets],
                "set_a": [m[0] for m in marks], "set_b": [m[1] for m in marks],
                "bands": [None if x is None else banded(x) for x in low],
                "sketch": [None if x is None else sketched(s, x) for s, x in zip(sets, low)],
            }

        return compute

    fields = "n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"
    return map_texts(docs, text, fields, make, drop=(text,))


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    ``pairs`` has the set marks of both ends as ``a_set`` and ``b_set``. The texts compared with one
    hub ``a`` follow it in a task, so a text moves once for each of its hubs; a hub with many partners
    is repeated for every few hundred of them.
    """
    pairs = written(pairs, "candidate_pairs")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / STREAM).alias("parts"))
    dealt = pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts"))
    hubs = dealt.select("a", "part", F.col("a").alias("id"), F.col("a_set").alias("own"), F.lit(0).alias("role")).distinct()
    asked = hubs.unionByName(dealt.select("a", "part", F.col("b").alias("id"), F.col("b_set").alias("own"), F.lit(1).alias("role")))
    held = maybe_among(docs, asked, "id").where("_maybe").drop("_maybe")
    rows = asked.join(held, "id").repartition("a", "part").sortWithinPartitions("a", "part", "role")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, key, hub = Shingles(), None, None
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                columns = [part.column(part.schema.get_field_index(n)).to_pylist() for n in ("a", "part", "id", "own", "role")]
                for a, piece, own, wanted, role, held in zip(*columns, shingles.sets(part.column(part.schema.get_field_index("text")))):
                    if not len(held) or mark(held)[0] != wanted:
                        continue  # another text under the same id
                    if role == 0:
                        key, hub = (a, piece), held
                    elif key == (a, piece):
                        both = len(np.intersect1d(hub, held, assume_unique=True))
                        if 100 * both >= percent * (len(hub) + len(held) - both):
                            found.append((a, own))
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])
        del shingles, hub
        give_back_memory()

    return rows.select("a", "part", "id", "own", "role", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """One row per document with its set size and its group of near duplicates.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a document's set
    has its distinct sequences of five words, or all words if there are fewer. Two documents
    are linked if their sets share at least ``percent`` % of their union. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (whether that is its own id).

    Documents without words are linked with nothing. Rows of one id are one document and
    share its links. A row without an id stays on its own: its component is null and it is kept.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = written(signatures(docs, "text"), "signatures").withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(CELLS)))
    full = signed.where("id is not null and n_shingles > 0")
    # copies of one text may be a large share of all rows, so they meet their class cell by cell
    cells = written(full.groupBy("set_a", "set_b", "cell").agg(F.min("id").alias("id")), "set_cells")
    classes = cells.groupBy("set_a", "set_b").agg(F.min("id").alias("id"))
    ones = written(full.join(classes, ["set_a", "set_b", "id"]).select("id", "set_a", "n_shingles", "bands", "sketch"), "classes")
    bits = [F.get("sketch", F.lit(k)).alias(x) for k, x in enumerate(BITS)]
    sketches = ones.select("id", F.col("set_a").alias("set"), F.col("n_shingles").alias("n"), *bits)

    def alike(pairs: DataFrame) -> DataFrame:
        """Distinct pairs that size and sketch leave open, with the marks of their sets."""
        for end in ("a", "b"):
            pairs = pairs.join(sketches.toDF(end, *(f"{end}_{x}" for x in sketches.columns[1:])), end)
        return pairs.where(maybe_similar("a_", "b_", percent)).select("a", "b", "a_set", "b_set").distinct()

    members = ones.select("id", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    met = written(members.join(hubs.drop("last"), "band"), "band_members")
    first = alike(met.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
    links = written(confirmed(first, docs, percent), "near_links")

    # pairs without the hub matter only where they could join two components
    groups = connected_components(links)
    rest = met.where("id != hub").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_bands = rest.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rest = rest.join(open_bands.select("band"), "band").join(sketches.drop("set"), "id")
    ends = [rest.select("band", *(F.col(x).alias(f"{end}_{x}") for x in rest.columns if x != "band")) for end in ("a", "b")]
    apart = (F.col("a_id") < F.col("b_id")) & (F.col("a_component") != F.col("b_component"))
    second = ends[0].join(ends[1].withColumnRenamed("band", "band_"), F.expr("band = band_") & apart & maybe_similar("a_", "b_", percent))
    second = second.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()
    links = links.unionByName(confirmed(alike(second), docs, percent))

    firsts = cells.drop("id").join(classes.withColumnRenamed("id", "first"), ["set_a", "set_b"])
    same = signed.select("id", "n_shingles", "set_a", "set_b", "cell").join(firsts, ["set_a", "set_b", "cell"], "left")
    # rows of one id may hold different sets, which links their classes
    ids = same.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    repeated = full.groupBy("id").agg(F.min("set_a").alias("x"), F.max("set_a").alias("y")).where("x < y").select("id")
    links = links.unionByName(ids.join(repeated, ids.a == repeated.id, "left_semi"))
    groups = connected_components(links).withColumnRenamed("id", "first")
    out = same.join(groups, "first", "left").withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")))
    return out.select(
        F.col("id").alias(doc_id), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def with_own_ids(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with ``_own``: the id, or a new one above 2^62 for each further text under the same id."""
    docs = docs.withColumn("_own", F.col(doc_id).cast("long"))
    held = F.xxhash64(text)
    mixed = docs.where("_own is not null").groupBy("_own").agg(F.min(held).alias("_first"), F.max(held).alias("_last"))
    mixed = written(mixed.where("_first < _last").drop("_last"), "mixed_ids")
    if mixed.isEmpty():
        return docs
    new = F.shiftrightunsigned(F.xxhash64("_own", text), 2) + F.lit(2**62)
    found = docs.join(mixed, "_own", "left").withColumn("_own", F.when(held != F.col("_first"), new).otherwise(F.col("_own")))
    return written(found.drop("_first"), "own_ids")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one of smallest id.

    Rows without an id stay. Rows that repeat an id are documents of their own, so only near
    duplicates among them go.
    """
    columns, docs = docs.columns, with_own_ids(docs, doc_id, text)
    found = near_duplicates(docs, "_own", text, percent)
    groups = found.where("_own is not null").groupBy("_own").agg(F.min("kept").alias("_kept"), F.count("*").alias("_rows"))
    # only documents that go or have exact copies under their id have to be moved
    few = written(groups.where("not _kept or _rows > 1").select("_own", "_kept"), "settled_ids")
    marked = maybe_among(docs, few, "_own")
    moved = marked.where("_maybe").join(few, "_own", "left").where("_kept is null or _kept")
    once = moved.where("_kept").dropDuplicates(["_own"]).unionByName(moved.where("_kept is null"))
    return marked.where("not _maybe").select(columns).unionByName(once.select(columns))
