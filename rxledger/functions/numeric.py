"""Numeric parsing and exact rounding.

Measures arrive as text. A value counts as a number only when, trimmed of
spaces, it is a plain decimal: optional sign, digits, optional fraction,
optional exponent. Everything else (``*``, ``1,234``, ``NaN``, ``$12.00``,
``12d``, a trailing tab or line break) is treated as missing. A value is
rounded once, from all its digits, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_WIDE = "decimal(38,18)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(c: str | Column) -> Column:
    """The value of a plain decimal text as ``decimal(38,18)``, else NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(_WIDE))


def safe_number(c: str | Column, dtype: str, default: float | int | None = 0) -> Column:
    """Parse a measure text into ``dtype`` with a default for anything else.

    ``bigint`` rounds half away from zero to a whole number; ``decimal(p,s)``
    rounds to ``s`` places; ``double`` keeps the parsed value. A value out of
    the target type's range takes the default as well.
    """
    trimmed = F.trim(_col(c))
    valid = trimmed.rlike(DECIMAL_TEXT)
    if dtype == "double":
        parsed = trimmed.try_cast("double")
        value = F.when(valid & ~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)
    else:
        scale = int(dtype.split(",")[1].rstrip(") ")) if dtype.startswith("decimal") else 0
        value = F.when(valid, trimmed.try_cast(f"decimal(38,{scale})").try_cast(dtype))
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(dtype))


def _rounded_quotient(num: str | Column, den: str | Column, places: int, scale: int) -> tuple[Column, Column]:
    """``round(scale * num / den * 10**places)`` half away from zero as a whole
    number, and the denominator; integer division on ``decimal(38,0)``."""
    n = _col(num).cast("decimal(38,0)") * F.lit(scale)
    d = _col(den).cast("decimal(38,0)")
    twice_den = (F.lit(2) * F.abs(d)).cast("decimal(38,0)")
    magnitude = (F.lit(2) * F.abs(n) * F.lit(10**places) + F.abs(d)).cast("decimal(38,0)")
    quotient = F.call_function("div", magnitude, twice_den)
    return (F.signum(n) * F.signum(d)).cast("bigint") * quotient, d


def exact_round_ratio(num: str | Column, den: str | Column, places: int, scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` half away from zero, exactly.

    Works on whole numbers in ``decimal(38,0)`` with integer division, so no
    binary or intermediate decimal rounding can move a value across a
    rounding boundary. Returns a double; NULL when ``den`` is NULL or 0.
    """
    signed, d = _rounded_quotient(num, den, places, scale)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(signed / F.lit(float(10**places)))


def exact_round_ratio_decimal(num: str | Column, den: str | Column, places: int, scale: int = 1,
                              dtype: str = "decimal(18,2)") -> Column:
    """As :func:`exact_round_ratio`, returned as an exact decimal ``dtype``."""
    signed, d = _rounded_quotient(num, den, places, scale)
    value = (signed.cast("decimal(38,0)") / F.lit(10**places).cast("decimal(38,0)")).cast(dtype)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(dtype)).otherwise(value)
