"""Collocations: phrases whose words stand together more often than they stand apart.

Phrase counts come from a suffix tree of words, cut off at the longest phrase and never built
as a whole. A first pass counts how often each word and each pair of words occurs. Pairs too rare
to start a phrase are left out; the others are the prefixes of subtrees. A second pass collects what follows
each prefix, and prefixes are dealt into groups that fit a memory budget, a prefix over the budget
being split by its next word. Every group then builds its own subtrees, in which a
phrase's count is the total of the leaves below it.

Words are 64-bit hashes of their text and language until the best phrases are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.common import CODE, FOLD, PRIME, SLICE_BYTES, powers, slices, text_bytes, written

LONGEST = 4
BUFFER = 1 << 20  # words that a task counts at once
BUDGET = 1 << 19  # suffixes in a group of prefixes
BITS = 1 << 25  # of the bitmaps that name prefixes; a full one only spares less work
UNKNOWN = "und"

PIECE_END = np.zeros(256, bool)
PIECE_END[[*range(10, 14), *b".,;:!?"]] = True
OUTSIDE = PIECE_END.copy()
OUTSIDE[[9, 32]] = True
MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def joined(*words: np.ndarray) -> np.ndarray:
    """One number for each sequence of words."""
    out = words[0]
    for word in words[1:]:
        out = mixed(out * MIX + word)
    return out


class Tokens:
    """The words of consecutive texts: ids, whether the next word belongs to the same piece, and texts."""

    def __init__(self):
        self.up, self.down = (powers(base, SLICE_BYTES + 1) for base in (PRIME, pow(PRIME, -1, 2**64)))
        self.salts: dict[str, int] = {}

    def salt(self, lang: str) -> int:
        if lang not in self.salts:
            self.salts[lang] = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
        return self.salts[lang]

    def read(self, part: pa.RecordBatch) -> dict[str, np.ndarray]:
        data, bounds = text_bytes(part.column(part.schema.get_field_index("text")))
        langs = part.column(part.schema.get_field_index("lang")).dictionary_encode()
        if len(data) > len(self.up):
            self.up, self.down = (powers(base, len(data)) for base in (PRIME, pow(PRIME, -1, 2**64)))
        inside = ~OUTSIDE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        first = inside & (edge[:-1] | np.concatenate([[True], ~inside[:-1]]))
        last = inside & (edge[1:] | np.concatenate([~inside[1:], [True]]))
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        if not len(starts):
            return {"id": np.zeros(0, np.uint64), "follows": np.zeros(0, bool), "start": starts, "end": ends, "lang": starts, "data": data, "langs": []}
        sums = np.add.reduceat(np.where(inside, CODE[data] * self.up[: len(data)], np.uint64(0)), starts) * self.down[starts]
        doc = np.searchsorted(bounds, starts, "right") - 1
        names = langs.dictionary.to_pylist()
        lang = np.asarray(langs.indices)[doc]
        ids = mixed(sums + np.array([self.salt(x) for x in names], np.uint64)[lang])
        piece = np.cumsum(PIECE_END[data])[starts] + doc
        follows = np.zeros(len(starts), bool)
        follows[:-1] = piece[1:] == piece[:-1]
        return {"id": np.maximum(ids, np.uint64(1)), "follows": follows, "start": starts, "end": ends, "lang": lang, "data": data, "langs": names}


def texts(read: dict[str, np.ndarray], at: np.ndarray) -> pa.Array:
    """The lower-cased words at the positions ``at``."""
    size = read["end"][at] - read["start"][at]
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    where = np.arange(offsets[-1]) + np.repeat(read["start"][at] - offsets[:-1], size)
    body = FOLD[read["data"][where]].astype(np.uint8)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.tobytes()), pa.py_buffer(body.tobytes()))


def shifted(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved to the front by so many places, with nothing behind them."""
    out = np.zeros_like(values)
    out[: max(0, len(values) - by)] = values[by:]
    return out


def buffered(docs: DataFrame, schema: str, count: Callable[[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]], words: bool = False) -> DataFrame:
    """``count`` applied to the word ids and piece marks of every few documents of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held, n, known = Tokens(), [], 0, np.zeros(0, np.uint64)

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                yield from count(*(np.concatenate([h[k] for h in held]) for k in (0, 1)))
                held.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                read = tokens.read(part)
                held.append((read["id"], read["follows"]))
                n += len(read["id"])
                if words:
                    ids, at = np.unique(read["id"], return_index=True)
                    new = ~np.isin(ids, known, assume_unique=True)
                    known = np.union1d(known, ids[new]) if len(known) < BUFFER else ids
                    langs = pa.array(read["langs"], pa.string())
                    yield counted(TEXT, ids[new], 0, langs.take(pa.array(read["lang"][at[new]])), texts(read, at[new]))
                    yield counted(TOTAL, np.zeros(len(langs), np.uint64), np.bincount(read["lang"], minlength=len(langs)), langs)
                if n >= BUFFER:
                    yield from flush()
                    n = 0
        yield from flush()

    return docs.mapInArrow(run, schema)


def named(columns: list, schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in schema.split(", ")])


COUNTED = "kind int, id long, n long, lang string, word string"
WORD, PAIR, TEXT, TOTAL = range(4)  # counts of words and of pairs, words spelt out, words of a language
SUFFIX = "part long, w1 long, w2 long, w3 long, w4 long, n long"
WORDS = [f"w{k + 1}" for k in range(LONGEST)]


def counted(kind: int, ids: np.ndarray, n: np.ndarray | int, lang: pa.Array | None = None, word: pa.Array | None = None) -> pa.RecordBatch:
    none = pa.nulls(len(ids), pa.string())
    n = np.broadcast_to(np.asarray(n, np.int64), len(ids))
    return named([np.full(len(ids), kind, np.int32), ids.view(np.int64), n, none if lang is None else lang, none if word is None else word], COUNTED)


def prefix_counts(docs: DataFrame, least: int) -> DataFrame:
    """Counts of the words and word pairs that are common enough, the texts of all words, and totals."""

    def count(ids: np.ndarray, follows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for kind, held in ((WORD, ids), (PAIR, joined(ids, shifted(ids, 1))[follows])):
            yield counted(kind, *np.unique(held, return_counts=True))

    # tasks have counted already, so rows are dealt out before they are added up
    rows = buffered(docs, COUNTED, count, words=True).repartition("id")
    counts = rows.groupBy("kind", "id", "lang", "word").agg(F.sum("n").alias("n"))
    return written(counts.where((F.col("n") >= least) | (F.col("kind") >= TEXT)), "prefix_counts")


def bitmap(ids: DataFrame) -> np.ndarray:
    """The ids folded into ``BITS`` bits, which reach the driver as at most 4 MB."""
    spot = F.pmod("id", F.lit(BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))
    rows = ids.groupBy(F.floor(spot / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[np.asarray(rows["at"])] = np.asarray(rows["bits"])
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool) if len(rows) else np.zeros(BITS, bool)


def suffixes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """What follows each common pair of words, counted, with the group that its prefix belongs to."""
    common, large = (np.packbits(bitmap(p)) for p in (pairs, pairs.where(F.col("n") > BUDGET // 2)))
    groups = np.uint64(max(1, (pairs.agg(F.sum("n")).first()[0] or 0) // BUDGET))

    def marked(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
        spot = (ids.view(np.int64) % BITS)
        return (bits[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8)) & 1 == 1

    def count(ids: np.ndarray, follows: np.ndarray) -> Iterator[pa.RecordBatch]:
        pair = joined(ids, shifted(ids, 1))
        starts = follows & marked(common, pair)
        words, goes_on = [ids, shifted(ids, 1)], starts
        for k in range(1, LONGEST - 1):
            goes_on = goes_on & shifted(starts, k)
            words.append(np.where(goes_on, shifted(ids, k + 1), np.uint64(0)))
        words, pair = [w[starts] for w in words], pair[starts]
        _, at, n = np.unique(joined(*words), return_index=True, return_counts=True)
        words, pair = [w[at] for w in words], pair[at]
        part = np.where(marked(large, pair), joined(pair, words[2]), pair) % groups
        order = np.lexsort((words[2], pair, part))
        yield named([x[order].view(np.int64) for x in (part, *words, n)], SUFFIX)

    return buffered(docs, SUFFIX, count)


def subtrees(rows: DataFrame, least: int) -> DataFrame:
    """The nodes of every group's subtrees with a common enough phrase (0 after its end), and their counts.

    Rows come in tree order, so a node is a run of rows and only one path of open nodes is held.
    Only a pair of words may be split over groups: its nodes are given whatever their counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        still = {depth: (None, 0) for depth in range(2, LONGEST + 1)}
        for batch in batches:
            if not batch.num_rows:
                continue
            held = np.stack([np.asarray(c) for c in batch.columns])
            for depth, (key, total) in still.items():
                own = held[: depth + 1]
                first = np.flatnonzero(np.concatenate([[True], (own[:, 1:] != own[:, :-1]).any(0)]))
                sums, keys = np.add.reduceat(held[-1], first), own[:, first]
                if key is not None and (keys[:, 0] == key).all():
                    sums[0] += total
                elif key is not None:
                    keys, sums = np.column_stack([key, keys]), np.concatenate([[total], sums])
                still[depth] = (keys[:, -1], sums[-1])
                yield nodes(keys[:, :-1], sums[:-1])
        for key, total in still.values():
            if key is not None:
                yield nodes(key[:, None], np.array([total]))

    def nodes(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        whole = (keys[-1] != 0) & ((sums >= least) | (len(keys) == 3))
        none = np.zeros(whole.sum(), np.int64)
        columns = [keys[k][whole] if k < len(keys) else none for k in range(1, LONGEST + 1)]
        return named([*columns, sums[whole]], ", ".join(f"{w} long" for w in (*WORDS, "n")))

    ordered = rows.repartition("part").sortWithinPartitions("part", *WORDS)
    return ordered.mapInArrow(run, ", ".join(f"{w} long" for w in (*WORDS, "n")))


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r`` and ``score`` of their lowest-scoring cut."""
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("phrase").alias(side), F.col("a").alias(n)), side)
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    cuts = cuts.withColumn("score", score.cast("long"))
    best = cuts.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("phrase", "a", "cut.l", "cut.r", "cut.score")


def mostly_inside(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that stand inside one longer phrase in at least ``percent`` % of their places."""
    longer = phrases.where(F.size("phrase") > 2)
    lengths = F.sequence(F.lit(2), F.size("phrase") - 1)
    inner = F.flatten(F.transform(lengths, lambda m: F.transform(F.sequence(F.lit(1), F.size("phrase") - m + 1), lambda at: F.slice("phrase", at, m))))
    most = longer.select(F.explode(inner).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("most"))
    return phrases.join(most, "phrase").where(100 * F.col("most") >= percent * F.col("a")).select("phrase")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` best phrases of two to four words in every language.

    A-Z are lower-cased. Texts fall into pieces at line ends and ``.,;:!?``, pieces into words at spaces and tabs.
    A phrase lies within one piece and occurs at least ``least`` times (``a``). Cut in two, its parts occur
    ``l`` and ``r`` times, and ``2000000 * a / (l + r)``, rounded down, scores the cut; the worst cut counts.
    Phrases found inside one longer phrase in ``inside`` % of their places or more are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``,
    by score, then count, then text.

    A null language is ``und``; null and empty texts have no words. Repeated rows count each time. An empty
    table gives an empty table; other columns play no part.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text is not null")
    prefixes = prefix_counts(docs, least)
    counted, spelling = prefixes.where(F.col("kind") == WORD).select("id", "n"), prefixes.where(F.col("kind") == TEXT)
    words = spelling.select("id", "lang", "word").join(counted, "id")
    nodes = subtrees(suffixes(docs, prefixes.where(F.col("kind") == PAIR).select("id", "n")), least)
    found = nodes.groupBy(*WORDS).agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    phrases = written(found.select(F.filter(F.array(*WORDS), lambda w: w != 0).alias("phrase"), "a"), "phrases")
    counts = phrases.unionByName(counted.select(F.array("id").alias("phrase"), F.col("n").alias("a")))
    kept = scored(phrases, counts).join(mostly_inside(phrases, inside), "phrase", "left_anti")

    # texts are looked up for the best phrases only, with all that tie with the last of them
    kept = kept.withColumn("id", F.col("phrase")[0]).join(words.select("id", "lang"), "id")
    order = [F.desc("score"), F.desc("a")]
    best = written(kept.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).drop("rank", "id"), "best_phrases")
    spelt = best.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id")
    spelt = spelt.groupBy("phrase").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    totals = prefixes.where(F.col("kind") == TOTAL).groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = best.join(spelt, "phrase").join(totals, "lang").withColumn("phrase", F.col("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    return ranked.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
