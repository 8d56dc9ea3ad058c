"""Rounded statistics: two decimals, halves away from zero.

Means are taken over values read as ``decimal(18,6)`` so the result does not depend on
the order in which partial sums are combined; a plain ``round(avg(double), 2)`` can land
on either side of a tie depending on the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL6 = "decimal(18,6)"


def as_decimal6(x: Column) -> Column:
    """A concentration as an exact six-place decimal (NULL if it does not fit)."""
    return x.try_cast(DECIMAL6)


def finite(x: Column) -> Column:
    """The value unless it is NaN or infinite, which sensors send for "unknown"."""
    return F.when(F.abs(x) < float("inf"), x)


def round2(x: Column) -> Column:
    """Round a double to two decimals, half away from zero, via its decimal value."""
    return F.round(as_decimal6(x), 2).cast("double")


def rounded_mean(x: Column) -> Column:
    """Mean of the non-NULL values to two decimals; NULL when there are none."""
    d = as_decimal6(x)
    return F.round(F.sum(d) / F.count(d), 2).cast("double")


def rounded_max(x: Column) -> Column:
    return round2(F.max(finite(x)))


def rounded_min(x: Column) -> Column:
    return round2(F.min(finite(x)))


def micros_sql(column: str) -> str:
    """SQL for a concentration in whole millionths, in which sums are exact."""
    return f"CAST(round(CAST({column} AS DECIMAL(18,6)) * 1000000) AS HUGEINT)"


def rounded_ratio_sql(s: str, n: str) -> str:
    """SQL for a sum of millionths over a count, to two decimals; NULL for a count of zero."""
    return (
        f"CAST(sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * nullif({n}, 0) * 10000)) AS DOUBLE) / 100"
    )


def rounded_mean_sql(column: str) -> str:
    """SQL for the same mean, exact in integer micro-units (used by reference SQL)."""
    return rounded_ratio_sql(f"sum({micros_sql(column)})", f"count({column})")


def round2_sql(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(18,6)), 2) AS DOUBLE)"
