"""Benchmark decontamination with an FM-index per shard of training text.

A shard's words become symbols, and its suffix order gives a Burrows-Wheeler transform
that a wavelet matrix answers rank queries on. All benchmark phrases are searched
backwards at once; the rows of their intervals are traced to sampled suffix positions,
and the covered words of each document are merged into spans.

Only runs of words that occur in the benchmark enter an index, since no phrase can
touch any other word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.common import WordHasher, map_texts, text_bytes

STEP = 16  # every so many positions a suffix position is kept
BLOCK_BYTES = 16 << 20  # benchmark text searched for in one pass

WORD = np.zeros(256, bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order, by doubling the compared length."""
    n, width = len(text), 1
    rank = text.astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (max(n, int(rank.max(initial=0))) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if n == 0 or new[-1] == n - 1 or width >= n:
            return order
        width *= 2


class FmIndex:
    """Backward search and position lookup over a sequence of symbols; 0 is a separator."""

    def __init__(self, text: np.ndarray, symbols: int):
        text = np.append(text + 1, 0)  # an end of its own keeps rows and their predecessors in one order
        order = suffix_order(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 2))])
        self.bits = range(int(symbols + 1).bit_length() - 1, -1, -1)
        self.ones, self.zeros = [], []
        for k in self.bits:
            bit = (last >> k) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        kept = order % STEP == 0
        self.marks = np.concatenate([[0], np.cumsum(kept)])
        self.kept, self.size = order[kept], len(text)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often the symbol stands in the transform before the row."""
        low = np.zeros_like(row)
        for k, ones, zeros in zip(self.bits, self.ones, self.zeros):
            up = (symbol >> k) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            low = np.where(up, zeros + ones[low], low - ones[low])
        return row - low

    def symbol(self, row: np.ndarray) -> np.ndarray:
        out = np.zeros_like(row)
        for k, ones, zeros in zip(self.bits, self.ones, self.zeros):
            up = ones[row + 1] > ones[row]
            out |= up.astype(out.dtype) << k
            row = np.where(up, zeros + ones[row], row - ones[row])
        return out

    def search(self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) of each phrase: the ``lengths`` symbols before its end in ``symbols``."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for k in range(1, int(lengths.max(initial=0)) + 1):
            own = np.flatnonzero((lengths >= k) & (low < high))
            symbol = symbols[ends[own] - k] + 1
            base = self.before[symbol]
            low[own], high[own] = base + self.rank(symbol, low[own]), base + self.rank(symbol, high[own])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of rows, walking back to the nearest kept suffix position."""
        out, walked, left = np.empty(len(row), np.int64), 0, np.arange(len(row))
        row = row.copy()
        while len(left):
            hit = self.marks[row + 1] > self.marks[row]
            out[left[hit]] = self.kept[self.marks[row[hit]]] + walked
            left, row = left[~hit], row[~hit]
            symbol = self.symbol(row)
            row, walked = self.before[symbol] + self.rank(symbol, row), walked + 1
        return out


class Phrases:
    """Windows of benchmark items: stretches of the benchmark, as symbols of its own vocabulary."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.hasher = WordHasher(WORD)
        column = pa.array([t or "" for _, t in items], pa.large_string())
        words, at = self.hasher.words(*text_bytes(column))
        self.vocabulary = np.unique(words)
        self.text = np.searchsorted(self.vocabulary, words) + 1
        sizes = np.minimum(np.diff(at), window)
        count = np.where(sizes > 0, np.diff(at) - sizes + 1, 0)
        self.owner = np.repeat(np.arange(len(items)), count)
        self.lengths = sizes[self.owner]
        self.ends = np.arange(len(self.owner)) - (np.cumsum(count) - count - at[:-1])[self.owner] + self.lengths
        self.names = [str(name) for name, _ in items]
        # a quick look at the top bits spares most words the search in the vocabulary
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.vocabulary >> np.uint64(48)] = True

    def symbols(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        own = np.flatnonzero(self.maybe[words >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.vocabulary, words[own]), len(self.vocabulary) - 1)
        out[own] = np.where(self.vocabulary[at] == words[own], at + 1, 0)
        return out

    def find(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every occurrence in the texts with word offsets ``at``."""
        none = np.zeros(0, np.int64)
        if not len(self.owner) or not len(words):
            return none, none, none
        symbol = self.symbols(words)
        edge = np.zeros(len(words) + 1, bool)
        edge[at] = True
        known = symbol > 0
        opens = np.flatnonzero(known & (edge[:-1] | ~np.concatenate([[False], known[:-1]])))
        ends = np.flatnonzero(known & (edge[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long = ends - opens >= self.lengths.min()
        opens, sizes = opens[long], (ends - opens)[long]
        if not len(opens):
            return none, none, none
        # runs side by side, a separator after each
        start = np.cumsum(sizes + 1) - (sizes + 1)
        source = np.arange(int((sizes + 1).sum())) + np.repeat(opens - start, sizes + 1)
        text = symbol[np.minimum(source, len(symbol) - 1)]
        text[start + sizes] = 0
        index = FmIndex(text, len(self.vocabulary))
        low, high = index.search(self.text, self.ends, self.lengths)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        return source[index.locate(row)], self.lengths[phrase], self.owner[phrase]


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, keep_text: bool = True,
) -> DataFrame:
    """``docs`` with the words that belong to passages of the benchmark.

    A passage is ``window`` consecutive words of an item, or all words of a shorter one.
    Words are runs of digits, ASCII letters in either case and non-ASCII characters. Adds
    ``n_words``, ``hit_spans`` (merged spans of covered words, as first and end word) and
    ``hit_items`` (ids of the items found, as text, sorted). Null texts have no words, items
    without words are never found, items of equal text are found together, and an item
    without an id is reported as ``None``. These columns replace input columns of the same names.

    The benchmark is searched for in blocks of bounded size, one pass over ``docs`` for each.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES) or 1
    marked = docs
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        marked = search(marked, text, [(r["id"], r["text"]) for r in own], window, k > 0, keep_text or k < blocks - 1)
    return marked


def search(docs: DataFrame, text: str, items: list[tuple[str, str]], window: int, more: bool, keep_text: bool) -> DataFrame:
    """One pass over ``docs``; with ``more`` it adds to the columns of an earlier pass."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def make():
        phrases = Phrases(shared.value, window)

        def compute(part: pa.RecordBatch) -> dict[str, object]:
            words, at = phrases.hasher.words(*text_bytes(part.column(part.schema.get_field_index(text))))
            first, length, item = phrases.find(words, at)
            doc = np.searchsorted(at, first, "right") - 1
            names: list[set[str]] = [set() for _ in range(part.num_rows)]
            pairs = np.unique(np.stack([doc, item]), axis=1)
            for d, i in pairs.T.tolist():
                names[d].add(phrases.names[i])
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, first + length, -1)
            if more:
                for d, row in enumerate(part.select(["hit_spans", "hit_items"]).to_pylist()):
                    names[d].update(row["hit_items"])
                    for s in row["hit_spans"]:
                        depth[at[d] + s["start"]] += 1
                        depth[at[d] + s["end"]] -= 1
            hit = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
            cut = np.zeros(len(words) + 1, bool)
            cut[at] = True
            opens = np.flatnonzero(hit[1:-1] & (~hit[:-2] | cut[:-1]))
            ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | cut[1:])) + 1
            spans: list[list[dict[str, int]]] = [[] for _ in range(part.num_rows)]
            for d, a, b in zip((np.searchsorted(at, opens, "right") - 1).tolist(), opens.tolist(), ends.tolist()):
                spans[d].append({"start": a - int(at[d]), "end": b - int(at[d])})
            return {"n_words": np.diff(at), "hit_spans": spans, "hit_items": [sorted(n) for n in names]}

        return compute

    fields = "n_words long, hit_spans array<struct<start: long, end: long>>, hit_items array<string>"
    return map_texts(docs, text, fields, make, drop=() if keep_text else (text,))
