"""Amount and clock parsing against brute-force versions on generated texts.

The texts are generated for the test from the characters the rules care
about, so most are malformed on purpose.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotlens.functions.expressions import parse_amount, parse_clock


def amount_brute_force(text: str):
    plain = text.replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", plain):
        return None
    try:
        value = Decimal(plain).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 14 else None


def clock_brute_force(text: str):
    collapsed = re.sub(r"\s+", " ", text)
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm])", collapsed)
    if not m:
        return None
    h, mi, s = int(m[1]), int(m[2]), int(m[3])
    if not (1 <= h <= 12 and mi <= 59 and s <= 59):
        return None
    return (h % 12 + (12 if m[4].upper() == "PM" else 0)) * 3600 + mi * 60 + s


def _run(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


amounts = st.text(alphabet="0123456789,.-+eE x", max_size=14)
clocks = st.one_of(
    st.text(alphabet="0123456789: APMapm\t", max_size=14),
    st.builds(
        lambda h, m, s, gap, ap: f"{h}:{m:02d}:{s}{gap}{ap}",
        st.integers(0, 13), st.integers(0, 61), st.integers(0, 61),
        st.sampled_from([" ", "  ", "\t", ""]), st.sampled_from(["AM", "pm", "Pm", "XM"]),
    ),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(amounts, min_size=200, max_size=200))
def test_amounts_match_brute_force(spark, texts):
    assert _run(spark, texts, parse_amount) == [amount_brute_force(t) for t in texts]


def test_amount_forms(spark):
    texts = [".5", "5.", "-.5e1", "0E40", "-0.0e99", ".0", ".", "e5", "1..2", "1.2.3", "+", "5d", "(20)", "1e3", "1,300"]
    expected = ["0.5", "5", "-5", "0", "0", "0", None, None, None, None, None, None, None, "1000", "1300"]
    assert _run(spark, texts, parse_amount) == [e and Decimal(e) for e in expected]


@settings(max_examples=5, deadline=None)
@given(st.lists(clocks, min_size=200, max_size=200))
def test_clocks_match_brute_force(spark, texts):
    assert _run(spark, texts, parse_clock) == [clock_brute_force(t) for t in texts]
