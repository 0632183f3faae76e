"""Shared expression helpers: rule ladders, exact rounding, clean text, calendars."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

_COLUMN_CACHE: dict[str, tuple[object, list[Column]]] = {}


def cached_columns(name: str, build) -> list[Column]:
    """A list of Columns built once per Spark context and reused.

    Only for lists that reference input columns by name, so that they fit any
    DataFrame of the same shape; building a rule-heavy projection costs
    thousands of JVM calls, reusing it costs none.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    cached = _COLUMN_CACHE.get(name)
    if cached is None or cached[0] is not sc:
        cached = (sc, build())
        _COLUMN_CACHE[name] = cached
    return list(cached[1])

# Characters removed from both ends of text: the space, the no-break space and the
# other Unicode space separators (U+1680, U+2000..U+200A, U+202F, U+205F, U+3000).
# Tabs are kept.
TRIM_CHARACTERS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def ladder(*branches: tuple[Column, object], default: object = UNKNOWN) -> Column:
    """First-match-wins CASE: ``ladder((cond, value), ..., default=...)``.

    A NULL condition does not match, so NULL inputs fall to the default.
    """
    cond, value = branches[0]
    expr = F.when(cond, _lit(value))
    for cond, value in branches[1:]:
        expr = expr.when(cond, _lit(value))
    return expr.otherwise(_lit(default))


def _lit(value: object) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def flag(cond: Column) -> Column:
    """True when the condition holds, false otherwise (never NULL)."""
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


def between(c: Column, lo, hi) -> Column:
    """Inclusive BETWEEN with exact decimal bounds for decimal columns."""
    return (c >= _num(lo)) & (c <= _num(hi))


def _num(v) -> Column:
    if isinstance(v, float):
        return F.lit(Decimal(repr(v)))
    return F.lit(v)


def dec(value: str) -> Column:
    """An exact decimal literal, e.g. ``dec('0.25')``."""
    return F.lit(Decimal(value))


def round2_double(x: Column) -> Column:
    """Round a double to two places, half away from zero, on the double value.

    ``round(x * 100) / 100`` rounds the binary value as stored, so 102/80
    (1.2749999...) gives 1.27 rather than the 1.28 that rounding its decimal
    rendering would give.
    """
    return F.round(x * F.lit(100.0)) / F.lit(100.0)


def to_decimal_2(x: Column, precision: int = 5) -> Column:
    """Two-place decimal of a double, rounded as :func:`round2_double`.

    Under ANSI mode a value that does not fit the precision fails the job.
    """
    return round2_double(x).cast(f"decimal({precision},2)")


def clean_text(c: Column) -> Column:
    """Trim the space characters of :data:`TRIM_CHARACTERS` from both ends."""
    return F.btrim(c, F.lit(TRIM_CHARACTERS))


def unicode_lower(c: Column) -> Column:
    """Lower-case text; capital dotted I (U+0130) becomes a plain 'i'.

    Java's locale-free lower-casing turns U+0130 into 'i' plus a combining dot;
    mapping it first gives the single letter that SQL engines usually return.
    """
    return F.lower(F.translate(c, "\u0130", "i"))


def clean_lower(c: Column) -> Column:
    """Lower-case, then trim as :func:`clean_text`."""
    return clean_text(unicode_lower(c))


def year_difference(start: Column, end: Column) -> Column:
    """Calendar years crossed from start to end, ignoring month and day."""
    return (F.year(end) - F.year(start)).cast("bigint")


def month_difference(start: Column, end: Column) -> Column:
    """Whole calendar months from start to end, ignoring days."""
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(ts.cast("date"), "month")


def mean_of_two_place_decimals(total: Column, count: Column) -> Column:
    """Mean of two-place decimals as a double from their exact sum and count.

    Scaling the exact sum to an integer before dividing keeps the result the
    correctly rounded quotient.
    """
    return F.when(count > 0, (total * 100).cast("double") / (count * 100).cast("double"))


def as_of_date(as_of) -> Column:
    """The as-of date as a Column: a given date, or today's date in the session."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")
