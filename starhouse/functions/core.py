"""Exact-arithmetic and text helpers, expressed as Spark Column builders.

The warehouse's business rules use integer arithmetic that truncates toward
zero, calendar-boundary date differences and fixed text formats.  Spark's
defaults differ (``/`` is fractional, ``avg`` is fractional, ``months_between``
is fractional), so each rule is spelled out here once, from built-in
expressions only, so that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column | str, b: Column | str) -> Column:
    """Integer division truncating toward zero; NULL for a NULL or zero divisor.

    ``-7 div 2`` is ``-3``.  A zero divisor gives NULL instead of an error.
    """
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a, b))


def iavg(c: Column | str) -> Column:
    """Aggregate: sum of the non-NULL values divided by their count, truncated.

    The result is a bigint (NULL when there are no non-NULL values).  Works as
    a grouped aggregate and over a window, and keeps partial aggregation.
    """
    c = _col(c)
    return idiv(F.sum(c), F.count(c))


def years_between_dates(start: Column | str, end: Column | str) -> Column:
    """Calendar years crossed between two dates: ``year(end) - year(start)``."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def months_between_dates(start: Column | str, end: Column | str) -> Column:
    """Calendar months crossed: ``12*(year(end)-year(start)) + month(end)-month(start)``.

    31 Jan to 1 Feb is one month; this is not Spark's fractional
    ``months_between``.
    """
    start, end = _col(start), _col(end)
    return (
        (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    ).cast("int")


def money_text(n: Column | str) -> Column:
    """``'$ '`` followed by the integer in plain digits (``'$ 123'``, ``'$ -5'``)."""
    return F.concat(F.lit("$ "), _col(n).cast("string"))


def percent_hundredths(x: Column | str, total: Column | str) -> Column:
    """``x / total * 100`` in exact arithmetic, rounded half away from zero, in hundredths.

    Returns a bigint count of hundredths of a percent; NULL when ``x`` or
    ``total`` is NULL or ``total`` is 0.  Uses decimal(38,0) integer division,
    so there is no floating-point or double-rounding error at any magnitude.
    """
    x = _col(x).cast("decimal(38,0)")
    t = _col(total).cast("decimal(38,0)")
    num = F.abs(x) * 20000 + F.abs(t)
    den = F.abs(t) * 2
    magnitude = F.call_function("div", num, den)
    sign = F.when((x < 0) != (t < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(t != 0, (magnitude * sign).cast("bigint"))


def percent_text(x: Column | str, total: Column | str) -> Column:
    """Share as text: two decimals, ',' thousands separators and '%' (``'0.13%'``)."""
    h = percent_hundredths(x, total)
    return F.concat(
        F.format_number((h.cast("decimal(38,0)") / 100).cast("decimal(38,2)"), 2),
        F.lit("%"),
    )


def share_decimal(x: Column | str, total: Column | str, precision: int = 12) -> Column:
    """Share in percent as ``decimal(precision, 2)``, rounded half away from zero."""
    h = percent_hundredths(x, total)
    return (h.cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")


def capitalize_first(c: Column | str) -> Column:
    """Trim spaces, upper-case the first character and lower-case the rest.

    ``'  mary ANN '`` gives ``'Mary ann'``; ``''`` stays ``''``; NULL stays NULL.
    """
    t = F.trim(_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def match_key(c: Column | str) -> Column:
    """Key for text matching that ignores case and trailing spaces.

    Leading spaces still count, as in the source systems' comparisons.
    """
    return F.upper(F.rtrim(_col(c)))


def ntz_literal(value) -> Column:
    """A timestamp without time zone from a Python datetime, independent of any time-zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
