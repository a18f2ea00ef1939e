"""Resharding by minimum-cost flow: equal new shards for the fewest moved bytes.

Rows lie in blocks of their old shard. A flow network carries the bytes of the old
shards to the capacities of the new ones, where only a change of shard costs. Whole
blocks then follow the flow, and the files of the shards that gained or lost blocks are
written again.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.common import written

GROUPS = 8  # files of one new shard written side by side


def cheapest_flow(supply: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard, moving as few as possible.

    Augments along cheapest paths of the residual network; staying in the shard of the
    same number is free, any other move costs one per byte.
    """
    olds, news = range(len(supply)), range(len(capacity))
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(supply), list(capacity)
    cost = lambda i, j: int(i != j)
    while any(left) and any(room):
        # cheapest way from an old shard with bytes left to each new one, through swaps
        far = [(0, None) if left[i] else (np.inf, None) for i in olds]
        near = [(np.inf, None)] * len(capacity)
        changed = True
        while changed:
            changed = False
            for i in olds:
                for j in news:
                    if far[i][0] + cost(i, j) < near[j][0]:
                        near[j], changed = (far[i][0] + cost(i, j), i), True
                    if flow[i, j] and near[j][0] - cost(i, j) < far[i][0]:
                        far[i], changed = (near[j][0] - cost(i, j), j), True
        end = min((j for j in news if room[j]), key=lambda j: near[j][0])
        path, j = [], end
        while True:
            i = near[j][1]
            path.append((i, j, 1))
            if far[i][1] is None:
                break
            j = far[i][1]
            path.append((i, j, -1))
        most = min([left[i], room[end], *(flow[a, b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a, b] += way * most
        left[i] -= most
        room[end] -= most
    return {k: v for k, v in flow.items() if v}


def place_blocks(sizes: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each (old shard, block), following the cheapest flow."""
    olds = 1 + max((old for old, _ in sizes), default=-1)
    supply = [0] * olds
    for (old, _), size in sizes.items():
        supply[old] += size
    total = sum(supply)
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    wanted: dict[int, dict[int, int]] = defaultdict(dict)
    for (old, new), size in cheapest_flow(supply, capacity).items():
        wanted[old][new] = size
    placed, held = {}, [0] * shards
    for key in sorted(sizes, key=lambda k: (-sizes[k], k)):
        way = wanted[key[0]]
        new = max(way, key=lambda j: (way[j], -j)) if way else key[0] % shards
        way[new] = way.get(new, 0) - sizes[key]
        placed[key] = new
        held[new] += sizes[key]
    return settled(sizes, placed, held)


def settled(sizes: dict, placed: dict, held: list[int]) -> dict:
    """Moves single blocks from the fullest to the emptiest shard while that evens them out."""
    own: dict[int, set] = defaultdict(set)
    for key, new in placed.items():
        own[new].add(key)
    while held:
        full, low = max(range(len(held)), key=held.__getitem__), min(range(len(held)), key=held.__getitem__)
        gap = held[full] - held[low]
        fits = [k for k in own[full] if 0 < sizes[k] < gap]
        if not fits:
            break
        key = min(fits, key=lambda k: (abs(gap - 2 * sizes[k]), k))
        own[full].remove(key)
        own[low].add(key)
        placed[key] = low
        held[full] -= sizes[key]
        held[low] += sizes[key]
    return placed


def reshard(docs: DataFrame, old: Column, shards: int, doc_id: str = "doc_id", text: str = "text", blocks: int = 1024) -> DataFrame:
    """``docs`` in ``shards`` new shards of near equal bytes, written to the shared folder.

    ``old`` is the number of a row's present shard, from 0 (null counts as 0). A row's size is the
    UTF-8 bytes of its text plus one; null text has none. Adds ``size``, ``text_crc32``,
    ``old_shard``, ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.
    These replace input columns of the same names. Rows of equal id and text may share a
    block; every row gets a slot of its own.

    The driver sees one total for each of ``blocks`` blocks of an old shard, whatever the
    number of rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns({
        "size": F.octet_length(body).cast("long") + 1,
        "text_crc32": F.crc32(body),
        "old_shard": F.coalesce(old, F.lit(0)).cast("int"),
    })
    docs = docs.withColumn("_block", F.pmod(F.xxhash64(doc_id, "text_crc32"), F.lit(blocks)).cast("int"))
    totals = docs.groupBy("old_shard", "_block").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    placed = place_blocks({(r["old_shard"], r["_block"]): r["size"] for r in totals}, shards)
    filled, rows = [0] * shards, []
    for r in sorted(totals, key=lambda r: (r["old_shard"], r["_block"])):
        new = placed[r["old_shard"], r["_block"]]
        rows.append((r["old_shard"], r["_block"], new, filled[new]))
        filled[new] += r["n"]
    plan = docs.sparkSession.createDataFrame(rows, "old_shard int, _block int, shard int, _first long")
    # the plan has a row per block, at most ``blocks`` for each old shard
    docs = docs.drop("shard", "slot").join(F.broadcast(plan), ["old_shard", "_block"])

    crossed = {x for old, _, new, _ in rows if old != new for x in (old, new)}
    same = F.col("old_shard") == F.col("shard")
    stays = same & ~F.col("shard").isin(sorted(crossed)) if crossed else same
    files = docs.where(~stays).repartition("shard", F.col("_block") % GROUPS)
    moved = written(files, "shards", "shard").select(docs.columns)
    place = Window.partitionBy("old_shard", "_block").orderBy(doc_id, "text_crc32")
    both = moved.unionByName(docs.where(stays))
    return both.withColumn("slot", F.col("_first") + F.row_number().over(place) - 1).drop("_block", "_first")
