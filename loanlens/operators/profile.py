"""Column profiles of wide tables.

Per-column statistics are computed on a long (column_name, value) view of
the table: one Expand of the wide rows, then one grouped aggregation keyed
by column name.  Partial aggregation keeps the shuffle to a few rows per
column and task, and the final step is spread over columns instead of
being one task that merges every statistic of every column.
Statistics that need a second look at the values (fences, whiskers, bins)
join the long view with a per-column table whose size is bounded by the
schema, not the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions import count_where, safe_div
from loanlens.operators.quantiles import exact_quantiles
from loanlens.session import ensure_checkpoint_dir

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


# Bandwidths from its centre beyond which a Gaussian kernel is 0 in double precision.
KERNEL_REACH = 39.0


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def text_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def long_values(df: DataFrame, cols: list[str], ids=(), kind: str = "double") -> DataFrame:
    """(ids..., column_name, v) with v cast to one type; NULLs kept."""
    sel = df.select(*ids, *[F.col(c).cast(kind).alias(c) for c in cols])
    return sel.unpivot(list(ids), list(cols), "column_name", "v")


def column_list(spark: SparkSession, cols: list[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in cols], "column_name string")


def numeric_summary(spark: SparkSession, df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles, max."""
    long = long_values(df, cols).where(F.col("v").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quarts = exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75]).drop("n")
    out = column_list(spark, cols).join(stats, "column_name", "left").join(quarts, "column_name", "left")
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "sd", "min",
                      F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def quartile_fences(long: DataFrame, k: float = 1.5) -> DataFrame:
    """Per column: n, q1, median, q3 and the k * IQR fences (columns with values only)."""
    q = exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75])
    iqr = F.col("q3") - F.col("q1")
    return q.select("column_name", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")).select(
        "*", (F.col("q1") - F.lit(k) * iqr).alias("low_fence"), (F.col("q3") + F.lit(k) * iqr).alias("high_fence"))


def _fenced(df: DataFrame, cols: list[str], k: float):
    long = long_values(df, cols).where(F.col("v").isNotNull())
    fences = quartile_fences(long, k)
    joined = long.join(F.broadcast(fences), "column_name")
    v = F.col("v")
    outside = (v < F.col("low_fence")) | (v > F.col("high_fence"))
    agg = joined.groupBy("column_name").agg(
        count_where(outside).alias("outliers"),
        F.min(F.when(v >= F.col("low_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("high_fence"), v)).alias("upper_whisker"))
    return fences.join(agg, "column_name")


def iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Values strictly beyond Q1 - k IQR or Q3 + k IQR, per column with values."""
    t = _fenced(df, cols, k)
    return t.select("column_name", "q1", "q3", "low_fence", "high_fence", "outliers",
                    (F.lit(100.0) * F.col("outliers") / F.col("n")).alias("outlier_pct"))


def box_summary(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles and whiskers at the furthest values inside the fences."""
    t = _fenced(df, cols, k)
    return t.select("column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def histograms(spark: SparkSession, df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts between each column's min and max; empty bins are
    kept, the maximum falls in the last bin, a constant column has one bin."""
    long = long_values(df, cols).where(F.col("v").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                          F.count(F.lit(1)).alias("n"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    raw_bin = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1
    near = F.greatest(F.least(raw_bin, F.lit(bins)), F.lit(1))
    # rounding can put a value next to its bin: the printed edges decide
    near = (near + F.when((near < bins) & (F.col("v") >= F.col("lo") + near * F.col("w")), 1)
            .when((near > 1) & (F.col("v") < F.col("lo") + (near - 1) * F.col("w")), -1).otherwise(0))
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(near)
    counts = long.join(F.broadcast(rng), "column_name").groupBy("column_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    cells = rng.crossJoin(F.broadcast(grid)).where((F.col("w") > 0) | (F.col("bin") == 1))
    lower = F.when(F.col("w") == 0, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w"))
    upper = F.when(F.col("w") == 0, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w"))
    return cells.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", lower.alias("lower"), upper.alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def density_curve(spark: SparkSession, values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott's bandwidth s * n^(-1/5).

    Each value meets only the grid points in reach of the kernel, which is
    exactly 0 beyond, and the sums are partially aggregated per task.  The more
    values there are, the narrower the kernel and the fewer points it reaches.
    """
    v = F.col(col)
    vals = values.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v")
                                             & (F.abs(F.col("v")) != F.lit(float("inf"))))
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"),
                     F.max("v").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point")).crossJoin(stats).select(
        "point", "n", "h", (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1.0)).alias("x"))
    step, reach = (F.col("hi") - F.col("lo")) / F.lit(points - 1.0), F.col("h") * KERNEL_REACH
    spread = (F.col("h") > 0) & (step > 0)
    first = F.when(spread, F.greatest(F.floor((F.col("v") - reach - F.col("lo")) / step), F.lit(0))).otherwise(0)
    last = F.when(spread, F.least(F.ceil((F.col("v") + reach - F.col("lo")) / step), F.lit(points - 1))).otherwise(points - 1)
    near = vals.crossJoin(F.broadcast(stats)).select("v", "h", "lo", "hi", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
    z = (F.col("lo") + F.col("point") * step - F.col("v")) / F.col("h")
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit(float(np.sqrt(2 * np.pi)))
    dens = near.groupBy("point").agg(F.sum(phi).alias("s"))
    return grid.join(dens, "point", "left").select(
        "point", "x", (F.when(F.col("h") > 0, F.coalesce("s", F.lit(0.0))).otherwise(F.col("s")) / (F.col("n") * F.col("h"))).alias("density"))


def _pearson(n, sxx, syy, sxy):
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def label_correlation(df: DataFrame, cols: list[str], label: str = "TARGET") -> DataFrame:
    """Pairwise-complete Pearson r of every column with the label, ranked by signed r."""
    long = long_values(df, cols, ids=[label]).where(F.col("v").isNotNull() & F.col(label).isNotNull())
    y = F.col(label).cast("double")
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("pairs"), F.regr_sxx(y, "v").alias("sxx"), F.regr_syy(y, "v").alias("syy"),
        F.regr_sxy(y, "v").alias("sxy"))
    out = column_list(df.sparkSession, cols).join(agg, "column_name", "left").select(
        "column_name", _pearson(F.col("pairs"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("r"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))
    # columns with equal correlations differ by rounding noise, so the rank looks at 12 places
    rank = F.row_number().over(Window.orderBy(F.bround("r", 12).desc_nulls_last(), "column_name"))
    return out.select("column_name", "r", "pairs", rank.cast("int").alias("rank"))


_PAIR_SCHEMA = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"


def _pair_moments(cols: list[str], shifts: list[float]):
    shift = np.asarray(shifts, dtype="float64")

    def per_partition(batches):
        p = len(cols)
        acc = None
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan) - shift
            m = (~np.isnan(x)).astype("float64")
            xz = np.where(m > 0, x, 0.0)
            part = (m.T @ m, xz.T @ m, (xz * xz).T @ m, xz.T @ xz)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        ii, jj = np.triu_indices(p, k=1)
        yield pd.DataFrame({"i": ii.astype("int32"), "j": jj.astype("int32"), "n": n[ii, jj],
                            "sx": sx[ii, jj], "sy": sx[jj, ii], "sxx": sxx[ii, jj], "syy": sxx[jj, ii],
                            "sxy": sxy[ii, jj]})

    return per_partition


def correlated_pairs(df: DataFrame, cols: list[str], min_abs: float = 0.8) -> DataFrame:
    """Pearson r of every column pair over rows where both are present, |r| >= min_abs.

    Each task reduces its rows to pairwise moment matrices with NumPy (one
    row per column pair), and Spark sums them across tasks.  Columns are
    shifted by their minimum first so that the moments stay well conditioned.
    """
    from loanlens.session import ship_package

    ship_package(df.sparkSession)
    cols = sorted(cols)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    mins = data.agg(*[F.min(c).alias(c) for c in cols]).collect()[0]
    shifts = [0.0 if mins[c] is None else float(mins[c]) for c in cols]
    moments = data.mapInPandas(_pair_moments(cols, shifts), _PAIR_SCHEMA)
    tot = moments.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    tiny = F.lit(1e-12)
    ok = (n >= 2) & (cxx > tiny * F.col("sxx")) & (cyy > tiny * F.col("syy"))
    raw = cxy / F.sqrt(cxx * cyy)
    r = F.when(ok, F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)))
    names = F.array(*[F.lit(c) for c in cols])
    out = tot.select(F.element_at(names, F.col("i") + 1).alias("column_a"),
                     F.element_at(names, F.col("j") + 1).alias("column_b"),
                     r.alias("r"), n.cast("bigint").alias("pairs"))
    return out.where(F.abs("r") >= min_abs)


def skew_profile(df: DataFrame, cols: list[str], cutoff: float = 2.0) -> DataFrame:
    """Sample-adjusted skewness g1 * sqrt(n(n-1)) / (n-2); columns beyond the cutoff."""
    long = long_values(df, cols).where(F.col("v").isNotNull())
    agg = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), F.skewness("v").alias("g1"),
                                          F.var_pop("v").alias("m2"))
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("m2") > 0),
                  F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    out = agg.select("column_name", "n", skew.alias("skewness"))
    return out.where(F.abs("skewness") > cutoff)


def category_profile(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Per text column and level (missing included): count, share of all rows,
    distinct non-missing levels, and frequency rank.

    Levels are sorted by range over all tasks and ranked within each range, so
    a column of many levels isn't ranked by one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    long = long_values(df, cols, kind="string").withColumnRenamed("v", "level")
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("level").asc_nulls_last()]
    ranged = counts.repartitionByRange("column_name", *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    per_col = Window.partitionBy("column_name")
    sizes = ranged.groupBy("column_name", "_range").agg(F.count(F.lit(1)).alias("n"), F.count("level").alias("levels")).select(
        "column_name", "_range", F.sum("levels").over(per_col).alias("distinct_levels"),
        (F.sum("n").over(per_col.orderBy("_range")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("column_name", "_range").orderBy(*order)
    ranked = ranged.withColumn("place", F.row_number().over(inside)).join(sizes, ["column_name", "_range"]).select(
        "column_name", "level", "count", "distinct_levels", (F.col("before") + F.col("place")).cast("int").alias("rank"))
    return ranked.crossJoin(rows).select(
        F.lit(table).alias("table"), "column_name", "level", "count",
        (F.col("count") / F.col("rows")).alias("share"), "distinct_levels", "rank")


def class_balance(df: DataFrame, label: str = "TARGET") -> DataFrame:
    g = df.groupBy(label).agg(F.count(F.lit(1)).alias("applicants"))
    return g.withColumn("share", F.col("applicants") / F.sum("applicants").over(Window.partitionBy()))


def missing_counts(df: DataFrame, cols=None) -> DataFrame:
    """(column_name, missing) for every column in one pass; NaN counts as missing."""
    cols = cols or df.columns
    exprs = []
    for f in df.schema.fields:
        if f.name not in cols:
            continue
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        exprs.append(count_where(miss).alias(f.name))
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *exprs)
    return wide.unpivot("__rows", list(cols), "column_name", "missing").withColumnRenamed("__rows", "rows")


def missing_profile(df: DataFrame, table: str) -> DataFrame:
    m = missing_counts(df).where(F.col("missing") > 0)
    rank = F.row_number().over(Window.orderBy(F.col("missing").desc(), "column_name"))
    return m.select(F.lit(table).alias("table"), "column_name", "missing",
                    (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"),
                    rank.cast("int").alias("rank"))


def missing_indicators(df: DataFrame, cols: list[str], min_share: float = 0.3) -> DataFrame:
    m = missing_counts(df, cols).withColumn("missing_share", F.col("missing") / F.col("rows"))
    return m.where(F.col("missing_share") >= min_share).select(
        "column_name", "missing_share", F.concat("column_name", F.lit("_MISSING")).alias("flag_column"),
        F.col("missing").alias("flagged_rows"))


def add_missing_flags(df: DataFrame, cols: list[str]) -> DataFrame:
    """0/1 ``<col>_MISSING`` flags for the given columns."""
    return df.withColumns({f"{c}_MISSING": F.col(c).isNull().cast("int") for c in cols})


def median_values(spark: SparkSession, df: DataFrame, cols: list[str]) -> DataFrame:
    long = long_values(df, cols)
    agg = long.groupBy("column_name").agg(count_where(F.col("v").isNull()).alias("missing"))
    med = exact_quantiles(long, ["column_name"], [0.5]).select("column_name", F.col("q")[0].alias("median"))
    return column_list(spark, cols).join(agg, "column_name", "left").join(med, "column_name", "left").select(
        "column_name", "median", F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))


def distinct_counts(df: DataFrame, cols: list[str], kind: str) -> DataFrame:
    """Exact distinct non-missing values per column, as a two-level aggregation."""
    long = long_values(df, cols, kind=kind).where(F.col("v").isNotNull())
    return long.select("column_name", "v").distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"))


def approx_summary(df: DataFrame, table: str, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles, in one pass."""
    long = long_values(df, cols).where(F.col("v").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"), F.max("v").alias("max"))
    agg = column_list(df.sparkSession, cols).join(agg, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return agg.select(F.lit(table).alias("table"), "column_name", "n", "mean", "min", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def approx_cardinality(df: DataFrame, table: str, cols: list[str], rsd: float = 0.02) -> DataFrame:
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return wide.unpivot("__rows", cols, "column_name", "approx_distinct").select(
        F.lit(table).alias("table"), "column_name", F.col("__rows").alias("rows"), "approx_distinct")


def mean_as_text(v):
    """Shortest round-trip text of a double, NULL for NULL."""
    from pyspark.sql import SparkSession

    from loanlens.session import ship_package

    ship_package(SparkSession.getActiveSession())

    @F.pandas_udf("string")
    def fmt(s: pd.Series) -> pd.Series:
        return s.map(lambda x: None if pd.isna(x) else repr(float(x)))

    return fmt(v)


def fill_values(spark: SparkSession, df: DataFrame, numeric: list[str], text: list[str],
                constant_share: float = 0.5, constant: str = "Unknown") -> DataFrame:
    """Fill value per column: mean for numbers, mode for text, or a constant for
    text that is mostly missing."""
    miss = missing_counts(df, numeric + text).select(
        "column_name", (F.col("missing") / F.col("rows")).alias("missing_share"))
    means = long_values(df, numeric).groupBy("column_name").agg(F.avg("v").alias("mean"))
    num = means.select("column_name", F.lit("mean").alias("method"), mean_as_text(F.col("mean")).alias("fill_value"))
    counts = long_values(df, text, kind="string").where(F.col("v").isNotNull()).groupBy(
        "column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    modes = counts.groupBy("column_name").agg(
        F.min_by("v", F.struct(-F.col("c"), F.col("v"))).alias("mode"))
    txt = column_list(spark, text).join(modes, "column_name", "left").join(miss, "column_name").select(
        "column_name",
        F.when(F.col("missing_share") > constant_share, "constant").otherwise("mode").alias("method"),
        F.when(F.col("missing_share") > constant_share, F.lit(constant)).otherwise(F.col("mode")).alias("fill_value"))
    return num.unionByName(txt).join(miss, "column_name").select("column_name", "method", "fill_value",
                                                                  "missing_share")
