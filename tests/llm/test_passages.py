"""Removal of repeated passages against a plain search of all strings."""

import random
from collections import Counter

import pytest

from tidelake.llm import passages


def texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60) for _ in range(4)]
    out = [None, "", "short", "ab" * 300, "x" * 250, "x" * 40, "漢字" * 50, "\0" * 130]
    for _ in range(60):
        out.append(" ".join([prose(rng.randint(0, 40)), rng.choice(shared)[rng.randint(0, 90) :], prose(rng.randint(0, 40)), rng.choice(shared)[: rng.randint(20, 300)]]))
    return out + [out[20]] * 5 + [out[21] + " end"]


@pytest.mark.parametrize("large, chunk", [(4000, 1 << 20), (3, 500)])
def test_removed_bytes_match_all_strings(spark, monkeypatch, large, chunk):
    monkeypatch.setattr(passages, "LARGE", large)
    monkeypatch.setattr(passages, "CHUNK", chunk)
    width, rows = 100, texts()
    raw = [(t or "").encode() for t in rows]
    seen = Counter(b[i : i + width] for b in raw for i in range(len(b) - width + 1))
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(rows)], "doc_id long, text string, kept string")
    found = {r["doc_id"]: r for r in passages.remove_repeats(docs, width=width).collect()}
    assert len(found) == len(rows)
    for i, b in enumerate(raw):
        gone = set()
        for s in range(len(b) - width + 1):
            if seen[b[s : s + width]] > 1:
                gone.update(range(s, s + width))
        r = found[i]
        assert bytes(r["kept"]) == bytes(x for k, x in enumerate(b) if k not in gone), i
        assert (r["n_bytes"], r["n_removed"]) == (len(b), len(gone))
        assert r["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_no_documents(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_planted_passages(spark):
    # made-up texts of distinct words; one passage of 900 bytes stands in three of them, one of 399 bytes, brackets included, in two
    prose = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    long, short = prose("passage", 99)[:900], prose("near", 99)[:397]
    rows = [prose(f"own{k}x", 80) for k in range(5)]
    rows = [f"{t}<{k}>{long}[{k}]" if k < 3 else f"{t}<{k}>{short}[{k}]" for k, t in enumerate(rows)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect()}
    for k, text in enumerate(rows):
        left = text.replace(f">{long}[", "") if k < 3 else text
        assert found[k]["n_bytes"] == len(text)
        assert found[k]["n_removed"] == len(text) - len(left), k
        assert bytes(found[k]["kept"]).decode() == left
