"""Numeric column helpers: exact decimal rounding of doubles, number parsing and float text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1, the constant of Dekker's splitting of a double into two 26-bit halves.
_SPLITTER = 134217729.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _round_scaled(x: Column, s: float) -> Column:
    """rint of x * s from the exact product: Dekker's splitting recovers the product's rounding
    error, and a product landing on a half moves toward the side that error points to."""
    p = x * F.lit(s)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * F.lit(s) - p) + (x - hi) * F.lit(s)
    r = F.rint(p)
    on_half = F.abs(p - r) == F.lit(0.5)
    return F.when(on_half & (err != 0), p + F.lit(0.5) * F.signum(err)).otherwise(r)


def round_half_even_exact(x, places: int = 2) -> Column:
    """Round a double to ``places`` decimals from its exact binary value, ties to even.

    This is how Python's ``round`` behaves (2.675 gives 2.67, 0.125 gives 0.12), unlike Spark's
    ``round``/``bround``, which round the shortest decimal text. Doubles of 2**52 and above are
    integers and come back unchanged; below that, where the scaled value would pass 2**53, only
    the fraction is scaled and rounded.
    """
    x = _col(x)
    s = float(10 ** places)
    whole = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")
    small = _round_scaled(x, s) / F.lit(s)
    split = whole + _round_scaled(x - whole, s) / F.lit(s)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(~finite | (F.abs(x) >= F.lit(2.0 ** 52)), x)
        .when(F.abs(x) * F.lit(s) >= F.lit(2.0 ** 52), split)
        .otherwise(small)
    )


# Text accepted as a number the way Python's float() accepts it: optional surrounding white space,
# sign, digits with single underscores between them, optional fraction and exponent, or
# nan / inf / infinity in any case.
_DIGITS = r"[0-9](?:_?[0-9])*"
PY_FLOAT_PATTERN = (
    r"^\s*[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
    r"(?:[eE][+-]?" + _DIGITS + r")?|(?i:nan|inf|infinity))\s*$"
)


def text_to_double(text) -> Column:
    """Parse number text as Python's ``float()`` would; anything else gives null."""
    t = _col(text)
    cleaned = F.regexp_replace(F.trim(t, F.lit(" \t\n\r\f\u000b")), "_", "")
    lowered = F.lower(cleaned)
    special = (
        F.when(lowered.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(lowered.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(lowered.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )
    return F.when(t.rlike(PY_FLOAT_PATTERN), F.coalesce(special, cleaned.try_cast("double")))


def _shortest_text(x: Column, java_text: Column) -> Column:
    """Java 17 prints a few doubles with 17 or more digits where fewer read back; for those, the
    correctly rounded 16-digit form is used when it reads back as the same double (trailing zeros
    dropped later), else the 17-digit form."""
    digits = F.length(F.regexp_replace(F.regexp_extract(java_text, r"^-?([0-9.]+)", 1), r"[.]|^0+|0+$", ""))
    d16 = F.format_string("%.15e", x)
    d17 = F.format_string("%.16e", x)
    chosen = F.when(d16.try_cast("double") == x, d16).otherwise(d17)
    as_java = F.regexp_replace(F.regexp_replace(chosen, r"e\+?", "E"), r"E(-?)0+([0-9])", "E$1$2")
    return F.when(digits >= 17, as_java).otherwise(java_text)


def _python_notation(x: Column, s: Column) -> Column:
    pattern = r"^(-?)([0-9])(?:\.([0-9]+))?E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    lead = F.regexp_extract(s, pattern, 2)
    frac = F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", "")
    exp = F.regexp_extract(s, pattern, 4).try_cast("int")
    digits = F.concat(lead, frac)
    ndig = F.length(digits)
    int_part = F.when(ndig <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - ndig))) \
        .otherwise(F.substr(digits, F.lit(1), exp + 1))
    frac_part = F.when(ndig <= exp + 1, F.lit("0")).otherwise(F.substr(digits, exp + 2))
    positional_big = F.concat(sign, int_part, F.lit("."), frac_part)
    positional_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci_mantissa = F.when(frac == "", lead).otherwise(F.concat(lead, F.lit("."), frac))
    exp_text = F.abs(exp).cast("string")
    scientific = F.concat(sign, sci_mantissa, F.lit("e"),
                          F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                          F.when(F.abs(exp) < 10, F.concat(F.lit("0"), exp_text)).otherwise(exp_text))
    converted = (
        F.when((exp >= 16) | (exp < -4), scientific)
        .when(exp >= 0, positional_big)
        .otherwise(positional_small)
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(~s.rlike(pattern), s)
        .otherwise(converted)
    )


def python_float_text(x) -> Column:
    """Write a double as Python's ``repr`` does: shortest round-trip digits, '35.0', 'nan', 'inf',
    and positional notation for decimal exponents from -4 up to 15. Subnormal doubles (below
    2.2e-308) keep Java's digits. On large frames prefer ``with_python_float_text``, which stages
    the intermediate text so the generated code stays small."""
    x = _col(x)
    return _python_notation(x, _shortest_text(x, x.cast("string")))


def with_python_float_text(df, value: str, out: str):
    """Add ``out``: ``python_float_text`` of column ``value``, in two projections."""
    staged = df.withColumn("_java_text", _shortest_text(F.col(value), F.col(value).cast("string")))
    return staged.withColumn(out, _python_notation(F.col(value), F.col("_java_text"))).drop("_java_text")

