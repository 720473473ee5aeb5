"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  They encode the missing-value rules of the domain:
NaN is missing, a quotient with a zero divisor is missing unless a rule
says otherwise, and a sum over nothing is zero where the feature says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c) -> Column:
    """True when a value is NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def present(c) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def clean(c) -> Column:
    """NaN as NULL."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_div(num, den) -> Column:
    """num / den as double; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def div_fill(num, den, fill: float) -> Column:
    """num / den, where a nonzero numerator over a zero divisor gives ``fill``.

    0 / 0 and NULL inputs stay NULL.
    """
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when((d == 0) & (n != 0), F.lit(float(fill))).otherwise(F.try_divide(n, d))


def sum0(c) -> Column:
    """Sum that is 0, not NULL, when nothing is summed."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def share(cond: Column) -> Column:
    """Share of rows meeting ``cond``; rows where it is NULL count as misses."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def risk_band(p, low: float = 0.2, high: float = 0.5) -> Column:
    """LOW below ``low``, MEDIUM below ``high``, otherwise HIGH; NULL stays NULL."""
    p = col(p)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < low, F.lit("LOW"))
            .when(p < high, F.lit("MEDIUM"))
            .otherwise(F.lit("HIGH")))


def pct_text(p, decimals: int) -> Column:
    """100 * p as text with a fixed number of decimals, rounded half to even, and '%'."""
    v = F.bround(col(p) * 100.0, decimals)
    return F.concat(F.format_string(f"%.{decimals}f", v), F.lit("%"))


DASHBOARD_BANDS = (0.2, 0.5)
SERVICE_BANDS = (0.35, 0.65)
