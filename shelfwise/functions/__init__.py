"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, scale: int = 0) -> Column:
    """Round half to even (banker's rounding), as planners' reports expect."""
    return F.bround(col_or(c), scale)


def to_double(c) -> Column:
    return col_or(c).cast("double")


def safe_div(num, den) -> Column:
    """``num / den`` as double, null when the divisor is 0 or null."""
    return F.try_divide(to_double(num), to_double(den))


def is_blank(c) -> Column:
    """Null or the empty string; white space counts as filled."""
    c = col_or(c)
    return c.isNull() | (c == F.lit(""))


def strip_ws(c) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(col_or(c), r"^\s+|\s+$", "")


def split_list(c) -> Column:
    """A comma-separated id list as an array of trimmed ids (null stays null)."""
    return F.transform(F.split(col_or(c), ","), lambda x: strip_ws(x))


def flag_list(*pairs: tuple[Column, str]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]),
        lambda x: x.isNotNull())


def days_between(later, earlier) -> Column:
    return F.datediff(col_or(later), col_or(earlier))


def impact_score(c) -> Column:
    """Demand impact of a calendar event: Very High or High 3, Medium 2, else 1."""
    c = col_or(c)
    return (F.when(c.isin("Very High", "High"), 3)
            .when(c == "Medium", 2)
            .otherwise(1))
