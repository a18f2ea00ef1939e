"""Quality rules: fixed limits on word counts, then robust outliers of text statistics.

Documents of one language and source mostly look alike. For every such group the
minimum covariance determinant (MCD) estimates where its transformed statistics lie: the mean
and covariance of the share ``INSIDE`` of documents that lie closest together. A document
whose Mahalanobis distance from them is too large is rejected. Junk can't hide itself by
stretching the estimate, since it isn't among the closest documents.

Only columns of Spark SQL are used. A concentration step is one aggregation of a
narrow table: distances fall into bins, each bin of a group carries the sums that a mean and
covariance need, and the nearest bins are added up. Values are whole multiples of ``1 / STEPS``,
so sums are exact and every run gives the same verdicts.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.common import written

WHITE = " \t\n\x0b\f\r"
GAP, SYMBOL = "[ \t-\r]+", "[#*$%&|<>]"
MIN_WORDS, MOST_REPEATED = 50, 50  # percent of the words

#: The transformed statistics, each with the spread below which differences mean nothing.
FEATURES = {"word_length": 0.05, "symbols": 0.05, "repeated_lines": 0.15, "repeated_words": 0.15}
STEPS = 256
INSIDE = 0.75
BINS = 32  # per doubling of the squared distance
ROUNDS = 30  # concentration steps at most; they end when no estimate changes
LEAST_GAIN = 0.01  # by which the log of a determinant's root has to fall

NAMES = list(FEATURES)
PAIRS = list(combinations_with_replacement(range(len(NAMES)), 2))


def chi_square(x: float, freedom: int) -> float:
    """The chi-square distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def chi_square_limit(share: float, freedom: int) -> float:
    """The value that ``share`` of a chi-square distribution stays below."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < share else (low, middle)
    return high


#: The closest part of a normal cloud is narrower than the whole; this makes up for it.
WIDEN = INSIDE / chi_square(chi_square_limit(INSIDE, len(NAMES)), len(NAMES) + 2)


def text_statistics(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    """Counts of every text: words and their characters, symbols, repeated lines and words."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    # a one-element generator keeps each array from being computed once per use
    held = docs.select(*keep, body.alias("_text"), lines.alias("_lines"), F.explode(F.array(words)).alias("_words"))
    triple = F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))
    triples = F.when(F.size("_words") > 2, F.slice(triple, F.lit(1), F.size("_words") - 2)).otherwise(F.array().cast("array<long>"))
    names = [c for c in held.columns if c not in ("_text", "_lines", "_words")]
    counted = held.select(
        *names,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.explode(F.array(triples)).alias("_triples"),
    )
    return counted.withColumn("n_repeat_words", repeated_words(F.col("_triples"))).drop("_triples")


def repeated_words(triples: Column) -> Column:
    """Words inside the three-word windows that a text holds at least twice."""
    ordered = F.sort_array(F.transform(triples, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

    def twice(held: Column) -> Column:
        same = lambda i: F.coalesce(F.get(held, i)["window"] == F.get(held, i + 1)["window"], F.lit(False))
        return F.filter(F.transform(held, lambda x, i: F.when(same(i - 1) | same(i), x["at"])), lambda at: at.isNotNull())

    # windows overlap: each adds the words since the one before it, three at most
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    add = lambda sofar, at: F.struct(at.alias("last"), (sofar["n"] + F.least(at - sofar["last"], F.lit(3))).alias("n"))
    spread = lambda held: F.aggregate(F.array_sort(twice(held)), start, add)["n"]
    total = F.aggregate(F.transform(F.array(ordered), spread), F.lit(0).cast("long"), lambda a, b: a + b)
    return F.when(F.size(F.array_distinct(triples)) == F.size(triples), F.lit(0).cast("long")).otherwise(total)


def transformed(stats: DataFrame) -> DataFrame:
    """``stats`` with the four transformed statistics in steps of ``1 / STEPS``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    values = {
        "word_length": F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "repeated_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
    }
    return stats.withColumns({f"_{name}": F.round(values[name] * STEPS).cast("long") for name in NAMES})


def factored(estimates: DataFrame) -> DataFrame:
    """Estimates ``m<i>``, ``c<i><j>`` with the Cholesky factor ``f<i><j>`` and the log of the determinant."""
    for i in range(len(NAMES)):
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}")
            for k in range(j):
                rest = rest - F.col(f"f{i}{k}") * F.col(f"f{j}{k}")
            estimates = estimates.withColumn(f"f{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"f{j}{j}"))
    volume = sum((F.log(f"f{i}{i}") for i in range(1, len(NAMES))), F.log("f00"))
    return estimates.withColumn("volume", volume)


def squared_distance() -> Column:
    """The squared Mahalanobis distance of a row joined with its group's estimate."""
    parts: list[Column] = []
    for i, name in enumerate(NAMES):
        rest = F.col(f"_{name}") - F.col(f"m{i}")
        for k, part in enumerate(parts):
            rest = rest - F.col(f"f{i}{k}") * part
        parts.append(rest / F.col(f"f{i}{i}"))
    return sum((part * part for part in parts[1:]), parts[0] * parts[0])


def spread_floor(i: int) -> Column:
    return F.lit(float((FEATURES[NAMES[i]] * STEPS) ** 2))


def sums() -> list[Column]:
    """What a mean and covariance are made of, as exact sums."""
    x = [F.col(f"_{name}") for name in NAMES]
    return [F.count("*").alias("n"), *(F.sum(v).alias(f"s{i}") for i, v in enumerate(x)), *(F.sum(x[i] * x[j]).alias(f"q{i}{j}") for i, j in PAIRS)]


def estimate(summed: DataFrame, widen: float, *keys: str) -> DataFrame:
    """Mean and covariance from sums; no spread falls below that of ``FEATURES``."""
    means = {f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(len(NAMES))}
    spread = {
        f"c{i}{j}": widen * (F.col(f"q{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) + (spread_floor(i) if i == j else 0.0)
        for i, j in PAIRS
    }
    return factored(summed.withColumns(means).withColumns(spread)).select(
        *keys, *means, *(f"f{i}{j}" for i in range(len(NAMES)) for j in range(i + 1)), "volume"
    )


def first_estimates(rows: DataFrame) -> DataFrame:
    """Two starts for every group: all of its rows, and their medians and quartiles."""
    whole = estimate(rows.groupBy("_group").agg(*sums()), 1.0, "_group").withColumn("start", F.lit(0))
    quarters = rows.groupBy("_group").agg(*(F.percentile(f"_{name}", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(f"p{i}") for i, name in enumerate(NAMES)))
    middle = {f"m{i}": F.col(f"p{i}")[1] for i in range(len(NAMES))}
    spread = {
        f"c{i}{j}": F.pow((F.col(f"p{i}")[2] - F.col(f"p{i}")[0]) / 1.349, 2) + spread_floor(i) if i == j else F.lit(0.0) for i, j in PAIRS
    }
    centred = factored(quarters.withColumns(middle | spread)).withColumn("start", F.lit(1))
    return whole.unionByName(centred.select(whole.columns))


def concentrated(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """The estimates from the share ``INSIDE`` of each group's rows nearest to the present ones."""
    near = F.floor(BINS * F.log2(squared_distance() + F.lit(2.0**-20))).cast("int")
    bins = rows.join(estimates, "_group").groupBy("_group", "start", near.alias("bin")).agg(*sums())
    group = Window.partitionBy("_group", "start")
    before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
    inner = bins.withColumns({"before": before, "all": F.sum("n").over(group)}).where(F.col("before") < INSIDE * F.col("all"))
    totals = [F.sum(c).alias(c) for c in bins.columns[3:]]
    return estimate(inner.groupBy("_group", "start").agg(*totals), WIDEN, "_group", "start")


def minimum_covariance(rows: DataFrame) -> DataFrame:
    """The estimate of least determinant for every ``_group`` of ``rows``."""
    estimates, mark = written(first_estimates(rows), "estimates"), None
    names = [c for c in estimates.columns if c not in ("_group", "start")]
    for step in range(ROUNDS):
        nearer = concentrated(rows, estimates).withColumn("rank", F.col("volume"))
        if step:  # an estimate stays unless the next one is tighter
            nearer = nearer.unionByName(estimates.withColumn("rank", F.col("volume") - LEAST_GAIN))
        kept = nearer.groupBy("_group", "start").agg(F.min_by(F.struct(*names), "rank").alias("e"))
        estimates = written(kept.select("_group", "start", "e.*").coalesce(1), "estimates")
        state = estimates.agg(F.bit_xor(F.xxhash64(*estimates.columns))).first()
        if state == mark:
            break
        mark = state
    names = [c for c in estimates.columns if c != "_group"]
    return estimates.groupBy("_group").agg(F.min_by(F.struct(*names), F.struct("volume", "start")).alias("e")).select("_group", "e.*")


def judge_quality(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source"), clean: float = 0.9999
) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, its ``distance`` and ``kept``.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a word that equal
    an earlier one, ``n_repeat_words`` the words inside three-word windows that occur twice or more.
    ``base_failed`` holds for texts of under 50 words or with more than half of their words repeated.
    The others are compared with their group; ``clean`` is the share of a normal
    cloud that stays, and ``distance`` is null where ``base_failed`` holds.

    A null text counts as empty. A null in ``groups`` is a value of its own. Repeated rows and
    ids are judged row by row, equal rows alike. A group of few documents judges with the
    least spreads of ``FEATURES``. An empty table gives an empty table; other columns play no part.
    """
    group = F.to_json(F.struct(*(F.col(g).cast("string").alias(f"g{i}") for i, g in enumerate(groups))), {"ignoreNullFields": "false"})
    stats = text_statistics(docs, text, F.col(doc_id).alias("_id"), group.alias("_group"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    stats = written(transformed(stats).withColumn("base_failed", failed), "text_statistics")
    best = minimum_covariance(stats.where("not base_failed"))
    judged = stats.join(written(best, "estimates"), "_group", "left")
    far = F.when(~F.col("base_failed"), F.sqrt(squared_distance()))
    limit = math.sqrt(chi_square_limit(clean, len(NAMES)))
    return judged.select(
        F.col("_id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(far <= limit, F.lit(False)).alias("kept"), far.alias("distance"),
    )
