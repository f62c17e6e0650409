"""Exact ratio rounding and truncation."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockledger.functions.numeric import round_ratio, trunc_div


def _half_away(fr: Fraction, k: int) -> float:
    scaled = abs(fr) * 10**k
    q = int(scaled)
    if scaled - q >= Fraction(1, 2):
        q += 1
    return float((q if fr >= 0 else -q)) / 10**k


def test_known_edges(spark):
    df = spark.createDataFrame(
        [(23 * 100, 80, 1, 28.8), (100, 2001, 1, 0.0), (-5, 2, 0, -3.0), (5, 2, 0, 3.0), (1, 3, 2, 0.33), (2, 3, 2, 0.67)],
        "n long, d long, k int, want double",
    )
    for row in df.collect():
        got = spark.range(1).select(round_ratio(F.lit(row.n), F.lit(row.d), row.k).alias("r")).first().r
        assert got == row.want, row


def test_zero_denominator_is_null(spark):
    assert spark.range(1).select(round_ratio(F.lit(5), F.lit(0), 1).alias("r")).first().r is None


def test_truncation_is_exact(spark):
    # 793 units over 91 days, 7 days of cover: doubles give 60, exact arithmetic 61.
    got = spark.range(1).select(trunc_div(F.lit(7 * 793), F.lit(91)).alias("r")).first().r
    assert got == 61


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20),
    st.integers(0, 3),
)
def test_matches_fractions(spark, pairs, k):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d"), k).alias("r")).collect()]
    want = [_half_away(Fraction(n, d), k) for n, d in pairs]
    assert got == want
