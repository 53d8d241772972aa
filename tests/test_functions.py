"""Column expressions: exact rounding and the parsing of delivered text."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.functions import (
    at_least_fraction,
    clean_text,
    count_is_bad,
    parse_count,
    parse_decimal,
    parse_report_date,
    pct,
    per_capita,
    rounded_ratio,
)


def exact_round(num: int, den: int, scale: int) -> float | None:
    """Half-away-from-zero rounding of scale*num/den to 2 places, by exact fractions."""
    if den == 0:
        return None
    q = Fraction(scale * num, den) * 100
    sign = -1 if q < 0 else 1
    whole = int(abs(q) + Fraction(1, 2))
    return sign * whole / 100 + 0.0


def test_pct_ties_and_edges(spark):
    rows = [(201, 20000), (1, 3), (2, 3), (-7, 287), (0, -7), (5, 0), (None, 4), (4, None), (287, 4000)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [1.01, 33.33, 66.67, -2.44, 0.0, None, None, None, 7.18]
    assert str(got[4]) == "0.0"


def test_per_capita_exact_tie(spark):
    # 100000 * 1 / 48000 = 2.083..., and 100000 * 3 / 48000 = 6.25 exactly.
    df = spark.createDataFrame([(1, 48000), (3, 48000), (6, 48000 * 4)], "a long, b long")
    got = [r[0] for r in df.select(per_capita("a", "b")).collect()]
    assert got == [2.08, 6.25, 3.13]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(10**12), max_value=10**12),
            st.integers(min_value=-(10**10), max_value=10**10),
        ),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([1, 100, 100000]),
)
def test_rounded_ratio_matches_exact_fractions(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", scale)).collect()]
    assert got == [exact_round(a, b, scale) for a, b in pairs]


def test_parse_count_forms(spark):
    # Made-up delivered texts, including the malformed ones a feed carries.
    texts = ["1234", " 1,234 ", "1234.0", "1234.00", "-12", "12.7", "n/a", "", "  ", None,
             "1e3", " 12 ", "12,34,5", "99999999999999999999", "+5", "-0.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_count("t").alias("v"), count_is_bad("t").alias("bad")).collect()
    assert [r.v for r in got] == [1234, 1234, 1234, 1234, -12, None, None, None, None, None,
                                  None, 12, 12345, None, None, 0]
    assert [r.bad for r in got] == [False, False, False, False, False, True, True, False, False, False,
                                    True, False, False, True, True, False]


def test_parse_decimal(spark):
    df = spark.createDataFrame([(t,) for t in ["41.57", " 3 ", ".5", "n/a", "", None, "1e2"]], "t string")
    assert [r[0] for r in df.select(parse_decimal("t")).collect()] == [41.57, 3.0, 0.5, None, None, None, None]


def test_parse_report_date_layouts(spark):
    texts = ["2021-02-03", "2/3/2021", "02/03/2021", "2021/02/03", " 2021-02-03 ", "2021-02-30",
             "2021-2-3", "not-a-date", "", None, "12021-01-01", "2021/2/3", "13/1/2021"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_report_date("t")).collect()]
    d = dt.date(2021, 2, 3)
    assert got == [d, d, d, d, d, None, None, None, None, None, None, None, None]


def test_clean_text_trims_unicode_space(spark):
    df = spark.createDataFrame([("  Canada  ",), ("Côte d'Ivoire",), (None,)], "t string")
    assert [r[0] for r in df.select(clean_text("t")).collect()] == ["Canada", "Côte d'Ivoire", None]


def test_at_least_fraction_is_exact_and_null_safe(spark):
    df = spark.createDataFrame(
        [(50, 100), (49, 99), (50, 101), (None, 10), (10, None), (0, 0)], "v long, b long"
    )
    got = [r[0] for r in df.select(at_least_fraction("v", "b", "0.5")).collect()]
    assert got == [True, False, False, False, False, True]
    assert df.select(F.count(F.lit(1))).first()[0] == 6
