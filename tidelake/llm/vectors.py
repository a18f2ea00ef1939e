"""Near-duplicate vectors by counting collisions on sorted projections.

Every vector is projected on many random lines. Two vectors collide on a line if they
lie within a window around each other, and similar vectors collide on most lines. The
window and the count that makes a pair a candidate follow from the wanted similarity and
recall; candidates are verified by cosine in double precision.

To keep windows short at any size, collisions are counted inside cells of vectors that lie
on the same side of several further lines. Cells are built in several independent tables, as
many as the recall asks for, and large cells are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.common import written
from tidelake.llm.components import connected_components

LINES = 32
REACH = 2.0  # half a window, in standard deviations of a similar pair's distance on a line
CELL = 512  # vectors that a cell should hold
BLOCK = 1024  # vectors of a cell that are compared at once
MISS = 1e-4  # share of similar pairs that all tables together may miss


def least_collisions(lines: int, miss: float) -> int:
    """The largest count that a similar pair falls short of with probability ``miss`` at most."""
    p = 2 * NormalDist().cdf(REACH) - 1
    short = 0.0
    for k in range(lines + 1):
        short += math.comb(lines, k) * p**k * (1 - p) ** (lines - k)
        if short > miss:
            return k
    return lines


def layout(n: int, similarity: float) -> tuple[int, int]:
    """Lines that bound a cell, and tables of cells, for ``n`` vectors."""
    sides = max(0, math.ceil(math.log2(max(1, n) / CELL)))
    together = (1 - math.acos(similarity) / math.pi) ** sides
    return sides, 1 if together == 1 else math.ceil(math.log(MISS) / math.log(1 - together))


def similar_in(rows: np.ndarray, first: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of similar unit rows, a stretch of pairs at a time; with two blocks, only pairs of one from each.

    The rows are sorted on every line. A row's window is then a range of ranks, and a collision is a rank inside it.
    """
    n = len(rows)
    lines = np.random.default_rng(17).standard_normal((rows.shape[1], LINES))
    # rounding must not push a pair out of a window
    window = REACH * math.sqrt(2 - 2 * similarity) + 1e-9
    spots = (rows @ lines).T
    order = np.argsort(spots[0], kind="stable")
    rows, first, spots = rows[order], first[order], spots[:, order]
    unsigned = np.min_scalar_type(n)  # a rank before the window wraps around to a large number
    ranks, opens, widths = (np.empty((LINES, n), unsigned) for _ in range(3))
    for k, line in enumerate(spots):
        by = np.argsort(line, kind="stable")
        ranks[k, by] = np.arange(n)
        low = np.searchsorted(line[by], line - window, "left")
        opens[k], widths[k] = low, np.searchsorted(line[by], line + window, "right") - low
    ends = np.searchsorted(spots[0], spots[0] + window, "right")
    least, crossing = least_collisions(LINES, MISS), not first.all()
    for a in range(0, n, 64):
        b = min(a + 64, n)
        end = int(ends[b - 1])
        count = np.zeros((b - a, end - a), np.int8)
        for k in range(LINES):
            count += ranks[k, None, a:end] - opens[k, a:b, None] < widths[k, a:b, None]
        i, j = np.nonzero(count >= least)
        i, j = i + a, j + a
        keep = (i < j) & ((first[i] != first[j]) if crossing else True)
        i, j = i[keep], j[keep]
        near = np.einsum("ij,ij->i", rows[i], rows[j]) >= similarity
        yield order[i[near]], order[j[near]]


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def cells_of(rows: np.ndarray, sides: int, tables: int) -> np.ndarray:
    """The cell of every unit row in every table."""
    lines = np.random.default_rng(23).standard_normal((rows.shape[1], tables * sides))
    over = (rows @ lines > 0).reshape(len(rows), tables, sides)
    return (over * (1 << np.arange(sides, dtype=np.int64))).sum(2) * tables + np.arange(tables)


def celled(vectors: DataFrame, width: int, sides: int, tables: int) -> DataFrame:
    """``vectors`` with their cells in all tables, as ``cells``."""
    schema = T.StructType(vectors.schema.fields + [T.StructField("cells", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = cells_of(unit_rows(batch.column("vector"), width), sides, tables)
            offsets = pa.array(np.arange(0, cells.size + 1, tables), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(cells.ravel(), pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], schema.names)

    return vectors.mapInArrow(run, schema)


def forest(n: int, i: np.ndarray, j: np.ndarray, root: np.ndarray) -> np.ndarray:
    """The smallest place reachable from each of ``n`` places over the links and those to ``root``."""
    i, j = np.concatenate([i, np.arange(n)]), np.concatenate([j, root])
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for ends in (i, j, root[i], root[j]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked(vectors: DataFrame, width: int, similarity: float) -> DataFrame:
    """What equally wide vectors (``id``, ``vector``, ``copies``) are linked to, without a row for each link.

    Every two blocks of a cell that are compared give at most one row (a, b, others) per vector: ``b`` is one vector
    of those reachable from ``a`` there, and ``others`` adds up the copies of all vectors found similar to it. The
    sum over all rows is exact, since a pair counts only in the first table where both share a cell.
    """
    sides, tables = layout(vectors.count(), similarity)
    rows = celled(vectors, width, sides, tables).select("id", "vector", "copies", F.explode("cells").alias("cell"))
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # every row meets its own block and each other block of its cell once
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.join(sizes, "cell").withColumn("own", own).withColumn("other", other)
    rows = rows.select("cell", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "id", "vector", "copies")

    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        unit, n = unit_rows(table.column("vector").combine_chunks(), width), table.num_rows
        others, root, cells = np.zeros(n, np.int64), np.arange(n), None
        for i, j in similar_in(unit, table.column("own").to_numpy() == key[1].as_py(), similarity):
            if not len(i):
                continue
            if cells is None:
                cells = cells_of(unit, sides, tables)
            new = (cells[i] == cells[j]).argmax(1) == key[0].as_py() % tables
            i, j = i[new], j[new]
            np.add.at(others, i, copies[j])
            np.add.at(others, j, copies[i])
            root = forest(n, i, j, root)
        some = others > 0
        return pa.table({"a": ids[some], "b": ids[root[some]], "others": others[some]})

    return rows.groupBy("cell", "x", "y").applyInArrow(run, "a long, b long, others long")


def similar_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", similarity: float = 0.95) -> DataFrame:
    """One row per vector with its number of links and its group.

    Two vectors of equal length are linked if their cosine is at least ``similarity``. Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether that is its own id). Vectors that are null, empty, zero or hold null or
    non-finite numbers are linked with nothing. A row without an id is linked with nothing and kept.
    Rows that repeat an id count as vectors of their own, and share a component.
    """
    given = table.schema[vector].dataType
    value = F.col(vector) if given == T.ArrayType(T.FloatType()) else F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)) & ~F.isnan(x))
    sound = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False)) & F.col(vec_id).isNotNull()
    rows = table.select(F.col(vec_id).cast("long").alias("id"), F.when(sound, value).alias("vector"))
    rows = written(rows, "vectors")
    # equal vectors are one class, so a group of copies costs one comparison
    full = rows.where("vector is not null")
    classes = written(full.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector_classes")
    links = None
    for (width,) in classes.select(F.size("vector")).distinct().collect():
        pairs = linked(classes.where(F.size("vector") == width).select("id", "vector", "copies"), width, similarity)
        links = pairs if links is None else links.unionByName(pairs)
    if links is None:
        links = rows.sparkSession.createDataFrame([], "a long, b long, others long")
    links = written(links, "vector_links")
    near = links.groupBy("a").agg(F.sum("others").alias("others"))
    firsts = classes.select("vector", F.col("id").alias("first"), "copies")
    out = rows.join(firsts, "vector", "left")
    groups = connected_components(links).select(F.col("id").alias("first"), "component")
    out = out.join(near.withColumnRenamed("a", "first"), "first", "left").join(groups, "first", "left")
    component = F.coalesce("component", "first", "id")
    return out.select(
        F.col("id").alias(vec_id), (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
