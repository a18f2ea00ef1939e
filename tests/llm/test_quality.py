"""Quality rules against plain counting, a plain estimate of the same kind, and planted junk."""

import re
from collections import Counter

import numpy as np
import pytest

from tidelake.llm import corpus, quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_statistics_and_labels(spark, data_root, table):
    docs = corpus.table(spark, f"{data_root}/{table}", "documents")
    good = {r["doc_id"]: r["quality"] for r in corpus.table(spark, f"{data_root}/{table}", "labels").collect()}
    found = quality.judge_quality(docs).collect()
    counts = Counter((r["doc_id"], plain(r["text"])) for r in docs.collect())
    assert Counter((r["doc_id"], tuple(r)[1:7]) for r in found) == counts
    assert not any(r["kept"] for r in found if r["base_failed"])
    judged = [r for r in found if not r["base_failed"] and good.get(r["doc_id"]) is not None]
    clean = [r["kept"] for r in judged if good[r["doc_id"]] == 1]
    junk = [r["kept"] for r in judged if good[r["doc_id"]] == 0]
    assert np.mean(clean) > 0.99 and np.mean(junk) < 0.2


def determinant(x):
    floors = np.diag([(s * quality.STEPS) ** 2 for s in quality.FEATURES.values()])
    return np.linalg.slogdet(quality.WIDEN * np.cov(x.T, bias=True) + floors)[1] / 2


def test_estimate_is_about_as_tight_as_many_random_starts(spark):
    draw = np.random.default_rng(5)
    rows = np.concatenate([draw.normal(0, (60, 30, 90, 80), (300, 4)), draw.normal(900, 20, (100, 4))]).round().astype(int)
    data = spark.createDataFrame([("g", *map(int, r)) for r in rows], "_group string, " + ", ".join(f"_{n} long" for n in quality.NAMES))
    found = quality.minimum_covariance(data).first()
    least = np.inf
    for _ in range(50):
        near = draw.choice(len(rows), 5, replace=False)
        for _ in range(30):
            x = rows[near]
            spread = np.cov(x.T, bias=True) + np.eye(4)
            gap = rows - x.mean(0)
            near = np.argsort(np.einsum("ij,jk,ik->i", gap, np.linalg.inv(spread), gap))[:300]
        least = min(least, determinant(rows[near]))
    assert abs(found["volume"] - least) < 0.1
    assert all(abs(found[f"m{i}"]) < 30 for i in range(4))


def test_missing_groups_ties_and_empty_tables(spark):
    # made-up texts: ordinary ones, and one full of symbols
    plain_text = " ".join(f"word{i}" for i in range(80))
    junk = " ".join(f"w{i}#$%&" for i in range(80))
    rows = [(1, plain_text, None, "a", 0), (1, plain_text, None, "a", 0), (2, None, "en", None, 0), (3, " \n\t", None, None, 0)]
    rows += [(10 + i, plain_text + " x" * (i % 3), "en", "a", 0) for i in range(20)] + [(99, junk, "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    found = [(r["doc_id"], r["kept"]) for r in quality.judge_quality(docs).collect()]
    assert sorted(found) == sorted((r[0], r[0] not in (2, 3, 99)) for r in rows)
    assert quality.judge_quality(docs.limit(0)).collect() == []
