"""Collocations against plain counting of every phrase."""

import re
from collections import Counter, defaultdict

import pytest

from tidelake.llm import collocations, corpus

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        nested = set()
        for p, a in held.items():
            for k in range(2, len(p)):
                nested |= {q for i in range(len(p) - k + 1) if 100 * a >= 80 * f[q := p[i : i + k]]}
        scored = []
        for p, a in held.items():
            if p not in nested:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("table, least", [("sf0.01", 30), ("odd", 5)])
def test_equal_to_plain_counting(spark, data_root, table, least):
    docs = corpus.table(spark, f"{data_root}/{table}", "documents")
    rows = [(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, collocations.collocations(docs, least=least).collect())) == plain(rows, least)


def test_ties_pieces_and_large_prefixes(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BUDGET", 8)
    rows = [("en", "Red fox, red fox; RED\tfox jumps high"), ("en", "red  fox jumps high\nred fox"), (None, "é é é é é é"), ("de", None), ("de", ""), ("fr", " . ")]
    docs = spark.createDataFrame(rows * 3, "lang string, text string")
    for top in (2000, 2):
        assert sorted(map(tuple, collocations.collocations(docs, least=2, top=top).collect())) == plain(rows * 3, 2, top)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string, word string, n long")
    assert collocations.collocations(docs).collect() == []
