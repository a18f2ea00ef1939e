"""Next value within a group, across range boundaries, against a sorted walk."""

import random

import pytest

from tidelake.operators.ordering import with_next


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_with_next(spark, width):
    rng = random.Random(5)
    # made-up keys and positions; key "hot" holds most rows
    rows = {(rng.choice(["hot", "hot", "hot", "a", "b"]), rng.randrange(0, 400)) for _ in range(600)}
    df = spark.createDataFrame(sorted(rows), "k string, pos bigint")
    got = {(r.k, r.pos): r.nxt for r in with_next(df, ["k"], "pos", width, "nxt").collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        ordered = sorted(p for k, p in rows if k == key)
        for a, b in zip(ordered, ordered[1:] + [None]):
            expected[(key, a)] = b
    assert got == expected
