"""Line de-duplication over levelled sorted runs of line hashes.

Every line gets a 128-bit hash of its normalised form. The lines are taken in
batches of ascending document id. A batch keeps the first document of each of its
hashes, anti-joins them with the runs already written and adds the rest as a new
sorted run; runs of one level are merged into one run of the next level when there
are enough of them. All runs together then name the one document that owns each
line, and a line goes from every other document.

Only columns of Spark SQL are used. Hot lines do not gather in one task: hashes are
pre-aggregated before they are dealt out, and lines are matched with their owner on
hash and document together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.common import written

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["_line_a", "_line_b"]


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased and nothing else; plain ASCII takes the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


class LineRuns:
    """Sorted runs of (hash, owner), merged level by level."""

    def __init__(self, fanout: int):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, run: DataFrame, level: int = 0) -> None:
        """Write ``run`` sorted by hash; a full level is merged into the next one."""
        while len(self.levels) <= level:
            self.levels.append([])
        run = written(run.repartition(*HASH).sortWithinPartitions(*HASH), "line_runs")
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self.add(reduce(DataFrame.unionByName, full), level + 1)


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """``docs`` without the lines that a document of smaller id holds too.

    Lines end at ``\\n``. Two lines are the same if they are equal without the ASCII
    white space at both ends and with A-Z lower-cased; shorter ones than ``min_chars``
    characters always stay, and so do repeats inside the owning document.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; these and the text replace
    input columns of the same names, and all other columns stay. Null text counts as one empty line. Rows of
    one id count as one document, and rows without an id as one that comes last.
    An empty table gives an empty table.
    """
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns({"_line_doc": order, "_line_tag": F.crc32(body), text: body})
    lines = docs.select("_line_doc", "_line_tag", F.posexplode(F.split(F.col(text), "\n", -1)).alias("_line_pos", "_line"))
    lines = lines.withColumn("_line", F.btrim("_line", F.lit(WHITE))).where(F.char_length("_line") >= min_chars)
    lines = lines.withColumn("_line", ascii_lower(F.col("_line")))
    lines = written(
        lines.select(
            "_line_doc", "_line_tag", "_line_pos",
            F.xxhash64("_line").alias(HASH[0]), F.xxhash64(F.lit("line"), "_line").alias(HASH[1]),
        ),
        "line_hashes",
    )

    steps = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("_line_doc", steps)).first()[0] if steps else []
    bounds = [None, *sorted(set(cuts or [])), None]
    runs = LineRuns(fanout)
    for low, high in zip(bounds, bounds[1:]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("_line_doc") > low)
        if high is not None:
            batch = batch.where(F.col("_line_doc") <= high)
        first = batch.groupBy(*HASH).agg(F.min("_line_doc").alias("_line_doc"))
        seen = runs.all()
        runs.add(first if seen is None else first.join(seen, HASH, "left_anti"))

    gone = lines.join(runs.all(), [*HASH, "_line_doc"], "left_anti")
    gone = gone.groupBy("_line_doc", "_line_tag").agg(F.sort_array(F.collect_set("_line_pos")).alias("_at"))
    # one character per line up to the last dropped one: 1 is dropped
    gap = lambda at, i: F.concat(F.repeat(F.lit("0"), at - F.coalesce(F.get("_at", i - 1), F.lit(-1)) - 1), F.lit("1"))
    gone = gone.select(
        "_line_doc", "_line_tag", F.size("_at").cast("long").alias("_n_gone"),
        F.array_join(F.transform("_at", gap), "").cast("binary").alias("_mask"),
    )
    joined = docs.join(gone, ["_line_doc", "_line_tag"], "left")
    held = F.split(F.col(text), "\n", -1)
    kept = F.filter(held, lambda _, i: F.substring("_mask", i + 1, 1) != F.lit(b"1"))
    return joined.withColumns({
        "n_lines": F.size(held).cast("long"),
        "n_dropped": F.coalesce("_n_gone", F.lit(0)).cast("long"),
        text: F.when(F.col("_mask").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
    }).drop("_line_doc", "_line_tag", "_n_gone", "_mask")
