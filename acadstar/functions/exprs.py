"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from acadstar.policy import DEFAULT_POLICY, Policy

NUMERAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove surrounding spaces and tabs only; inner text is kept."""
    return F.btrim(col(c), F.lit(" \t"))


def norm_id(c) -> Column:
    """Normalised student id: surrounding spaces and tabs removed, upper-cased."""
    return F.upper(trim_ws(c))


def blank_to_null(c) -> Column:
    """NULL for an empty or white-space-only string, the value unchanged otherwise."""
    c = col(c)
    return F.when(F.regexp_replace(c, r"\s", "") == "", F.lit(None).cast("string")).otherwise(c)


def non_blank(c) -> Column:
    """True when the text has a non-space character; NULL counts as blank."""
    return F.coalesce(F.regexp_replace(col(c), r"\s", "") != "", F.lit(False))


def numeral(c, scale: int = 4) -> Column:
    """A text field read as a number: trimmed numerals only, anything else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(NUMERAL_RE), t.try_cast(f"decimal(38,{scale})"))


def numeral_int(c) -> Column:
    return numeral(c).try_cast("int")


def numeral_long(c) -> Column:
    return numeral(c).try_cast("long")


def int_div(a: Column, b: Column) -> Column:
    """Integral division of two integer columns (truncates toward zero)."""
    return F.call_function("div", a, b)


def ratio(num, den, places: int, dtype: str | None = None) -> Column:
    """Exact num / den rounded half away from zero to `places` decimals.

    num and den are integer-valued columns. Computed with integer arithmetic
    as (2·|n|·10^k + d) div (2·d), so no binary floating point or intermediate
    decimal rounding can move a result that lies on a tie. NULL when den is 0
    or NULL.
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    scale = 10 ** places
    q = int_div(F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    value = signed.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-places)) if places else signed.cast("decimal(18,0)")
    out = F.when(d > 0, value)
    return out.cast(dtype) if dtype else out


def hundredths(c) -> Column:
    """A decimal with two places as a whole number of hundredths."""
    return (col(c) * F.lit(100)).cast("long")


def letter_of(total, policy: Policy = DEFAULT_POLICY) -> Column:
    """Letter grade of a total by the band table; NULL total gives NULL."""
    t = col(total)
    expr = F.when(t.isNull(), F.lit(None).cast("string")).when(
        (t < 0) | (t >= F.lit(policy.grade_ceiling)), policy.grade_fail_letter
    )
    for lower, letter, _ in policy.grade_bands:
        expr = expr.when(t >= F.lit(lower), letter)
    return expr.otherwise(policy.grade_fail_letter)


def points_of(total, policy: Policy = DEFAULT_POLICY) -> Column:
    """4-point value of a total by the band table, as decimal(3,2)."""
    t = col(total)
    fail = F.lit(policy.grade_fail_points).cast("decimal(3,2)")
    expr = F.when(t.isNull(), F.lit(None).cast("decimal(3,2)")).when(
        (t < 0) | (t >= F.lit(policy.grade_ceiling)), fail
    )
    for lower, _, pts in policy.grade_bands:
        expr = expr.when(t >= F.lit(lower), F.lit(pts).cast("decimal(3,2)"))
    return expr.otherwise(fail)


def passed_of(total, policy: Policy = DEFAULT_POLICY) -> Column:
    """Pass flag of a total: at least the pass mark; false when the total is NULL."""
    return F.coalesce(col(total) >= F.lit(policy.pass_mark), F.lit(False))


def weighted_total(att, hw, mid, fin, policy: Policy = DEFAULT_POLICY) -> Column:
    """Weighted total of the four parts, rounded half up to 2 places; NULL if any part is."""
    w = policy.score_weights
    s = (
        col(att) * F.lit(w[0])
        + col(hw) * F.lit(w[1])
        + col(mid) * F.lit(w[2])
        + col(fin) * F.lit(w[3])
    )
    return F.round(s, 2).cast("decimal(4,2)")


def conduct_label_of(score, bands=None, fallback=None, policy: Policy = DEFAULT_POLICY) -> Column:
    bands = policy.conduct_bands if bands is None else bands
    fallback = policy.conduct_fallback if fallback is None else fallback
    s = col(score)
    expr = F.when(s.isNull(), F.lit(None).cast("string"))
    for lower, label in bands:
        expr = expr.when(s >= lower, label)
    return expr.otherwise(fallback)


def gpa_band(gpa, fallback, policy: Policy = DEFAULT_POLICY) -> Column:
    """Standing (or degree class) of a 4-point GPA; `fallback` below the lowest band."""
    g = col(gpa)
    expr = None
    for lower, label in policy.standing_bands:
        cond = g >= F.lit(lower)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    fb = F.lit(fallback).cast("string") if fallback is not None else F.lit(None).cast("string")
    return expr.otherwise(fb)


def term_year(term_id) -> Column:
    return F.regexp_extract(col(term_id), r"^HK[0-9]-([0-9]{4})", 1)
