"""Exact rounding, ratios and display labels.

Money stays DECIMAL until the last step. Ratios are exact decimal quotients rounded half
away from zero once, so a value such as 23 * 100 / 160 = 14.375 becomes 14.38 (a double
computation gives 14.37) and no intermediate scale can round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"
_MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_integral(x: Column | str, scale: int = 2) -> Column:
    """``x * 10**scale`` as an exact DECIMAL(38,0); exact for inputs with at most ``scale`` places."""
    return (_col(x).cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast(_INT)


def exact_quotient(n: Column, d: Column) -> Column:
    """``n / d`` for integral values, null when ``d`` is 0, keeping 14 decimal places.

    The operand precisions are chosen so Spark's decimal division keeps scale 14 (numerators
    below 1e24, denominators below 1e22): a later rounding to a few places then sees the
    true quotient, never one already rounded at a coarser scale.
    """
    return F.try_divide(n.cast("decimal(24,0)"), d.cast("decimal(22,0)"))


def rounded_ratio(
    num: Column | str, den: Column | str, places: int = 2, factor: int = 1, scale: int = 2
) -> Column:
    """``num * factor / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are exact numbers (integers or decimals with at most ``scale``
    places). The result is null when ``den`` is 0 or null.
    """
    n = as_integral(num, scale) * F.lit(factor)
    q = exact_quotient(n, as_integral(den, scale))
    return F.round(q, places).cast("double")


def safe_percent(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num * 100 / den`` rounded half away from zero; null on a zero denominator."""
    return rounded_ratio(num, den, places=places, factor=100)


def mean_half_up(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero (exact for money totals)."""
    return rounded_ratio(total, count, places=places)


def round_money(x: Column | str) -> Column:
    """Two decimal places, half away from zero, on an exact decimal."""
    return F.round(_col(x).cast(_MONEY), 2)


def money_double(x: Column | str) -> Column:
    """A rounded money value as a double for output."""
    return round_money(x).cast("double")


def round_whole(x: Column | str) -> Column:
    """Nearest integer, halves toward positive infinity (12.5 -> 13, -2.5 -> -2)."""
    return F.floor(_col(x).cast("decimal(38,6)") + F.lit(0.5).cast("decimal(2,1)")).cast("bigint")


def number_or_zero(x: Column | str) -> Column:
    """Coerce to a double; null, NaN, infinity and text that is not a number become 0."""
    text = F.regexp_replace(_col(x).cast("string"), r"^\s+|\s+$", "")
    plain = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    as_double = F.when(plain, text.try_cast("double"))
    return F.when(F.abs(as_double) < float("inf"), as_double).otherwise(F.lit(0.0))


def _one_place(x: Column) -> Column:
    return F.round(x, 1).cast("string")


def compact_number(x: Column | str, money: bool = False) -> Column:
    """Short display label: 1.2B, 3.4M, 5.6K from the thousands, else a rounded integer with commas.

    Suffixed values keep one decimal, rounded half up on the exact quotient. ``money`` adds
    one leading '$'.
    """
    v = _col(x).cast("decimal(38,2)")
    power = F.when(v >= F.lit(10**9), 9).when(v >= F.lit(10**6), 6).when(v >= F.lit(10**3), 3)
    suffix = F.when(power == 9, "B").when(power == 6, "M").otherwise("K")
    scaled = F.round(exact_quotient(as_integral(v, 2), F.pow(F.lit(10.0), power + 2)), 1)
    label = F.coalesce(
        F.concat(scaled.cast("string"), suffix), F.format_number(round_whole(v), 0)
    )
    return F.concat(F.lit("$"), label) if money else label


def percent_label(x: Column | str) -> Column:
    """One decimal and '%', or an em dash for 0 and null."""
    v = _col(x)
    text = F.concat(_one_place(v.cast("decimal(38,6)")), F.lit("%"))
    return F.when(v.isNotNull() & (v != 0), text).otherwise(F.lit("—"))


def timestamp_label(ts: Column | str) -> Column:
    """Day-first date and time, e.g. 05/01/2024 10:00."""
    return F.date_format(ts, "dd/MM/yyyy HH:mm")
