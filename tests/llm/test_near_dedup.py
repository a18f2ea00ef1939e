"""Near-duplicate groups and components against brute force on built rows."""

import random
import re

from tidelake.llm.components import connected_components
from tidelake.llm.near_dedup import drop_near_duplicates, near_duplicates


def shingles(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall("[^\x20\x09-\x0d]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    links += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(110)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {x for a, b in links if a is not None and a != b for x in (a, b)}
    assert found == roots(ids, [x for x in links if None not in x])


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \n", "one", "ONE", "one two three", "One  two\tthree", "é é é é é é"]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):  # a chain of edits, so that some links miss the first document
            base = list(base)
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
    texts += [texts[10]] * 40
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = spark.createDataFrame([(i, texts[k], "own") for i, k in enumerate(order)], "doc_id long, text string, kept string")
    sets = [shingles(texts[k]) for k in order]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    want = roots(range(len(sets)), links)
    rows = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want and len(rows) == len(sets)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (want[r["doc_id"]] == r["doc_id"]) for r in rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {i for i, c in want.items() if i == c}


def test_rows_without_or_with_equal_ids(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (2, text), (2, "other words entirely"), (3, text), (4, "other words entirely")], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in near_duplicates(docs).collect())
    assert rows == [(0, 0, True), (2, 2, True), (2, 2, True), (3, 2, False), (4, 2, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_all_stay(spark):
    one, two = "a text of some words that is held here twice", "other words entirely, and they are found nowhere else"
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (2, two), (3, "third text"), (3, None)], "doc_id long, text string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    texts = sorted(r["text"] or "" for r in left.collect())
    assert texts == ["", one, two, "third text"]
