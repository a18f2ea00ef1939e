"""The typed trade parse against a plain-Python reading of the same rules."""

import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tidelake.functions.trades import PARITY_DECIMAL
from tidelake.operators.trades import typed_trades


class Num(str):
    """A JSON number token, kept as written."""

    def __new__(cls, text, integer):
        obj = super().__new__(cls, text)
        obj.integer = integer
        return obj


def load(text):
    return json.loads(
        text,
        parse_int=lambda x: Num(x, True),
        parse_float=lambda x: Num(x, False),
        parse_constant=lambda x: Num(x, False),
    )


def number(x, digits):
    if x is None or isinstance(x, (dict, list, bool)):
        return None
    try:
        d = Decimal(str(x).strip()) if isinstance(x, Num) else Decimal(x)
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Decimal("1e-16"), ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** digits else None


def expected_row(value, digits):
    if value is None:
        return (None,) * 5
    try:
        doc = load(bytes(value).decode("utf-8"))
    except ValueError:
        return (None,) * 5
    if not isinstance(doc, dict):
        return (None,) * 5
    s = doc.get("s")
    s = None if s is None or isinstance(s, (dict, list)) else (str(s) if not isinstance(s, bool) else str(s).lower())
    t = doc.get("t")
    t = int(t) if isinstance(t, Num) and t.integer and -(2**63) <= int(t) < 2**63 else None
    return (number(doc.get("c"), digits), number(doc.get("p"), digits), s, t, number(doc.get("v"), digits))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("decimal_type, digits", [(None, 22), (PARITY_DECIMAL, 4)])
def test_parse_matches_python(spark, request, which, decimal_type, digits):
    records = spark.read.parquet(f"{request.getfixturevalue(which)}/topic_records.parquet")
    rows = {(r.topic, r.partition, r.offset): r.value for r in records.collect()}
    expected = Counter(expected_row(v, digits) for v in rows.values())
    typed = typed_trades(records) if decimal_type is None else typed_trades(records, decimal_type)
    got = Counter(tuple(r) for r in typed.collect())
    assert got == expected
