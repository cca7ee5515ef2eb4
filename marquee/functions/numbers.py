"""Numeric helpers: exact money, half-even rounding and text measures.

Rounding follows 'scale, round half to even, unscale' on doubles:
``round_half_even(x, 2) == rint(x * 100) / 100``. Spark's ``bround`` on the
scaled double reads the shortest decimal form of the product, which equals the
binary value whenever that value is a tie, so the two agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import MONEY


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: Column | str, places: int) -> Column:
    scale = float(10**places)
    return F.bround(_c(x).cast("double") * F.lit(scale), 0) / F.lit(scale)


def percent_4(quotient: Column | str) -> Column:
    """Quotient rounded half-even to 4 places, times 100 (e.g. 0.03125 -> 3.12)."""
    return F.bround(_c(quotient).cast("double") * F.lit(10000.0), 0) / F.lit(100.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def _fail(text: Column, what: str, target: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), text, F.lit("'"))).cast(target)


def text_to_long(text: Column | str, what: str = "number", strict: bool = True) -> Column:
    """Integer from text such as '12' or '12.0'; null stays null."""
    t = _c(text)
    as_double = t.try_cast("double")
    value = F.coalesce(
        t.try_cast("long"), F.when(as_double == F.floor(as_double), as_double.cast("long"))
    )
    if not strict:
        return value
    return F.when(t.isNotNull() & value.isNull(), _fail(t, what, "long")).otherwise(value)


def text_to_double(text: Column | str, what: str = "number", strict: bool = True) -> Column:
    t = _c(text)
    value = t.try_cast("double")
    if not strict:
        return value
    return F.when(t.isNotNull() & value.isNull(), _fail(t, what, "double")).otherwise(value)


def text_to_money(
    text: Column | str, factor: int = 1, what: str = "amount", strict: bool = True
) -> Column:
    """Exact 2-place decimal of a decimal text times an integer factor."""
    t = _c(text)
    value = (t.try_cast("decimal(28,8)") * F.lit(factor)).cast(MONEY)
    if not strict:
        return value
    return F.when(t.isNotNull() & value.isNull(), _fail(t, what, "decimal(18,2)")).otherwise(value)
