"""Fitted column preparation: caps, rescaling, fills.

Each fit is one global aggregate (a handful of numbers per column) that is
broadcast back to the rows as a single-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.quantiles import exact_quantiles


def winsorize(df: DataFrame, cols: list[str], lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Raise values below the exact lo percentile to it and lower values above hi; missing stays missing."""
    long = df.select(F.lit(None).cast("int").alias("_"), *[F.col(c).cast("double") for c in cols]).unpivot(
        "_", list(cols), "column_name", "v")
    q = exact_quantiles(long, ["column_name"], [lo, hi])
    caps = q.agg(*[F.max(F.when(F.col("column_name") == c, F.col("q"))).alias(f"__q_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(caps))
    # greatest and least skip NULL, so missing values are kept apart
    capped = {c: F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.col(f"__q_{c}")[0]), F.col(f"__q_{c}")[1]))
              for c in cols}
    return out.select(*[capped.get(c, F.col(c)).alias(c) for c in df.columns])


def normalize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Min-max (``<c>_MINMAX``) and z-score (``<c>_Z``) versions of each column."""
    stats = df.agg(*[e for c in cols for e in (
        F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"), F.avg(c).alias(f"__avg_{c}"),
        F.stddev_samp(c).alias(f"__sd_{c}"))])
    out = df.crossJoin(F.broadcast(stats))
    keep = [c for c in df.columns if c not in cols]
    mm = [F.try_divide(F.col(c) - F.col(f"__min_{c}"), F.col(f"__max_{c}") - F.col(f"__min_{c}")).alias(f"{c}_MINMAX")
          for c in cols]
    z = [F.try_divide(F.col(c) - F.col(f"__avg_{c}"), F.col(f"__sd_{c}")).alias(f"{c}_Z") for c in cols]
    return out.select(*keep, *mm, *z)
