"""Scalar column expressions: value checks, parsing and indicator formulas.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# A finite decimal number with optional sign, fraction and exponent,
# allowing blanks around it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: str | Column) -> Column:
    """The value when it is a finite number, else null.

    NaN sorts above every number in Spark and null compares as null, so one
    comparison against infinity rejects null, NaN and both infinities.
    """
    c = col(c)
    return F.when(F.abs(c) < F.lit(INF), c)


def is_usable(c: str | Column) -> Column:
    """True for finite numbers; false for null, NaN and infinities."""
    return F.coalesce(F.abs(col(c)) < F.lit(INF), F.lit(False))


def is_missing(c: str | Column) -> Column:
    """True for null or NaN (infinities are present values)."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def nonfinite_to_null(c: str | Column) -> Column:
    return usable(c)


def parse_number(c: str | Column) -> Column:
    """Parse text as a finite decimal number; anything else gives null.

    '..', empty text, 'n/a', 'inf', 'NaN' and other words are rejected by the
    pattern, and overflowing exponents by the finiteness check.
    """
    c = col(c)
    parsed = F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
    return usable(parsed)


def year_of_column(name: str) -> int:
    """The integer year in an export column header such as ``yr1960``."""
    digits = "".join(ch for ch in name if ch.isdigit())
    return int(digits[:4])


def normalize_year_header(name: str) -> str:
    """A header that starts with a digit keeps its first four characters.

    ``'1960 [YR1960]'`` becomes ``'1960'``; other headers are unchanged.
    """
    return name[:4] if name[:1].isdigit() else name


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; null and NaN give null.

    Infinities fall on the bound of their side.
    """
    c = col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), c)))


def natural_increase(birth_rate: str | Column, death_rate: str | Column) -> Column:
    """Natural increase in percent from crude rates per 1,000 people."""
    return (usable(birth_rate) - usable(death_rate)) / 10.0


def code_from_name(name: str | Column) -> Column:
    """The first three characters of a name, upper-cased."""
    return F.upper(F.substring(col(name), 1, 3))


def growth_pct(current: Column, previous: Column) -> Column:
    """(current / previous - 1) * 100, null when previous is 0 or null."""
    return (F.try_divide(current, previous) - 1.0) * 100.0


def cagr_pct(current: Column, base: Column, years: int) -> Column:
    """Compound annual growth in percent; null unless both are positive."""
    ok = (current > 0) & (base > 0)
    return F.when(ok, (F.pow(current / base, F.lit(1.0 / years)) - 1.0) * 100.0)
