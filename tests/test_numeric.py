"""Column helpers against Python's own float semantics."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.numeric import (python_float_text, round_half_even_exact, text_to_double,
                                         with_python_float_text)


def _values():
    rng = random.Random(11)
    vals = [2.675, 0.125, 0.375, -2.675, 1.005, 0.0, -0.0, 0.5, 1.5, 2.5, -0.125, 1e-9, 123456.785,
            9999.0, 35.0, 12.5, 0.1 + 0.2, float("nan"), float("inf"), float("-inf")]
    vals += [round(rng.uniform(-1000, 1000), rng.randint(1, 6)) for _ in range(3000)]
    vals += [rng.randint(-100000, 100000) / 8 for _ in range(500)]
    vals += [rng.uniform(-1e6, 1e6) for _ in range(500)]
    return vals


def test_round_half_even_exact_matches_python(spark):
    vals = _values()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, x double")
    got = {r.i: (r.r2, r.r1) for r in df.select("i", round_half_even_exact("x", 2).alias("r2"),
                                                    round_half_even_exact("x", 1).alias("r1")).collect()}
    for i, v in enumerate(vals):
        for places, g in ((2, got[i][0]), (1, got[i][1])):
            want = round(v, places) if math.isfinite(v) else v
            if math.isnan(want):
                assert math.isnan(g)
            else:
                assert g == want, (v, places, g, want)


def test_python_float_text_matches_repr(spark):
    vals = [v for v in _values()] + [1e7, 12345678.91, 1e16, 1.5e-5, 0.0001, 123e20, -4.5e-7, 1e22, 2e23,
            1.7976931348623157e308, 2.2250738585072014e-308, 1e-300, 1.5e-100, 9007199254740993.0, 0.1, 1 / 3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, x double")
    got = {r.i: r.t for r in with_python_float_text(df, "x", "t").collect()}
    direct = {r.i: r.t for r in df.select("i", python_float_text("x").alias("t")).collect()}
    assert got == direct
    for i, v in enumerate(vals):
        assert got[i] == repr(v), (v, got[i])


CASES = ["", "nan", "NaN", "-inf", "Infinity", "12d", " 15", "1_000", "3.5", "-1", "n/a", "0x1p3", "1e2",
         "1__0", "_1", "1_", ".5", "5.", "+.5e-3", "1e", "e5", " 1 ", "\t7\n", "--1", "1.2.3", "١٢"]


@pytest.mark.parametrize("text", CASES)
def test_text_to_double_accepts_what_python_float_accepts(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(text_to_double("t").alias("v")).first().v
    try:
        want = float(text)
        if not text.isascii():
            want = None
    except ValueError:
        want = None
    if want is None:
        assert got is None
    elif math.isnan(want):
        assert math.isnan(got)
    else:
        assert got == want


from hypothesis import given, settings
from hypothesis import strategies as st

_NORMAL = st.floats(allow_nan=False, allow_infinity=False).filter(lambda v: v == 0 or abs(v) >= 2.2250738585072014e-308)


@settings(max_examples=8, deadline=None)
@given(st.lists(_NORMAL, min_size=1, max_size=300))
def test_rounding_and_text_properties(spark, vals):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, x double")
    rows = with_python_float_text(df, "x", "t").select(
        "i", "t", round_half_even_exact("x", 2).alias("r")).collect()
    for r in rows:
        v = vals[r.i]
        assert r.t == repr(v)
        want = round(v, 2)
        assert r.r == want or (abs(v) > 1e300 and (r.r is None or math.isinf(r.r) or math.isnan(r.r)))
