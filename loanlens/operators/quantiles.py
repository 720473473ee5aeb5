"""Exact quantiles and order statistics without one task per column.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which for a large column is one task holding the whole
column.  Here a first pass only counts values per bucket.  Buckets keep the
order of values (binary exponent and top mantissa bits, so one spans less
than 0.01% of relative range), and their sizes locate the few spans that hold
the wanted ranks.  A span that still holds many values, as in a column whose
values lie close together, is cut into equal parts and counted again until it
is small or a single value.  The last pass drops all other values before the
shuffle and sorts what is left.

For all columns of a wide table, ``column_quantiles`` takes the same steps but
counts and picks whole batches of a column at a time, so that the values needn't
first become rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import ship_package

MANTISSA_BUCKETS = 1 << 14
# Low bits of a double that buckets of whole columns leave out, which makes 256 buckets between powers of two.
COLUMN_BUCKET_SHIFT = 44
# A span with more values than this is counted again in finer parts.
FULL_SPAN = 1_000_000
SPAN_PARTS = 1 << 14
# Buckets that a task gathers over its batches before it passes them on.
MOST_BUCKETS = 500_000


def order_bucket(v: Column) -> Column:
    """A long that never decreases as v increases (0 for v = 0)."""
    a = F.abs(v)
    e = F.floor(F.log2(F.when(a < float("inf"), a)))
    m = F.least(F.greatest(F.floor((a / F.pow(F.lit(2.0), e) - 1) * MANTISSA_BUCKETS), F.lit(0)),
                F.lit(MANTISSA_BUCKETS - 1))
    key = (e + 1100) * MANTISSA_BUCKETS + m + 1
    key = F.when(a == float("inf"), F.lit(2200 * MANTISSA_BUCKETS)).otherwise(key)
    return F.when(v == 0, F.lit(0)).otherwise(F.signum(v) * key).cast("long")


def _wanted_spans(sizes: DataFrame, groups: list[str]) -> DataFrame:
    """The spans that hold a wanted rank, with the number of smaller values in their group.

    ``sizes`` has a row per group and bucket; ``_from`` counts the values below its first bucket.
    """
    upto = Window.partitionBy(*groups, "_from").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_from") + F.sum("_c").over(upto) - F.col("_c")
    held = F.filter("_ranks", lambda r: (r >= F.col("_start")) & (r < F.col("_start") + F.col("_c")))
    return (sizes.withColumn("_start", start).withColumn("_ranks", held).where(F.size("_ranks") > 0)
            .select(*groups, "n", "_start", "_ranks", "_c", "_low", "_high"))


def _within(vals: DataFrame, spans: DataFrame, groups: list[str]) -> DataFrame:
    """The values inside a span of their group; spans of a group don't overlap."""
    of = F.broadcast(spans.withColumnsRenamed({g: f"_of_{g}" for g in groups}))
    same = F.col("_v").between(F.col("_low"), F.col("_high"))
    for g in groups:
        same = same & (F.col(g) == F.col(f"_of_{g}"))
    return vals.join(of, same).drop(*[f"_of_{g}" for g in groups])


def order_statistics(long: DataFrame, groups: list[str], ranks: Callable[[Column], Column],
                     value: str = "v", full_span: int = FULL_SPAN) -> DataFrame:
    """``groups``, ``n``, ``found``: the non-NULL count of each group and a map from each wanted rank to its value.

    ``ranks`` turns the count into an array of distinct ranks, 0 being the
    smallest value.  Groups are meant to be columns or classes: the spans to
    look at, one per group and rank at most, pass through the driver.  Groups
    without a value are absent.  The counting passes run when this is called.
    """
    vals = long.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v"))
    sizes = vals.groupBy(*groups, order_bucket(F.col("_v")).alias("_b")).agg(*_span_size())
    return _found_in(lambda spans: vals, sizes, groups, ranks, full_span)


def _span_size() -> tuple[Column, Column, Column]:
    return F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_low"), F.max("_v").alias("_high")


def _found_in(values: Callable[[list], DataFrame], sizes: DataFrame, groups: list[str], ranks: Callable[[Column], Column],
              full_span: int) -> DataFrame:
    """The result of ``order_statistics``, from the sizes of all buckets and the values inside given spans.

    ``values`` may return others too; it isn't asked for spans of a single value.
    """
    spark = sizes.sparkSession
    sizes = (sizes.withColumns({"n": F.sum("_c").over(Window.partitionBy(*groups)), "_from": F.lit(0).cast("long")})
             .withColumn("_ranks", ranks(F.col("n"))))
    while True:
        wanted = _wanted_spans(sizes, groups)
        found = wanted.collect()
        mixed, single = [s for s in found if s["_low"] != s["_high"]], [s for s in found if s["_low"] == s["_high"]]
        singles = spark.createDataFrame(single, wanted.schema)
        if not any(s["_c"] > full_span for s in mixed):
            break
        spans = spark.createDataFrame(mixed, wanted.schema)
        place = (F.col("_v") - F.col("_low")) / (F.col("_high") - F.col("_low"))
        cut = (_within(values(mixed), spans.withColumnRenamed("_start", "_from").drop("_c"), groups)
               .groupBy(*groups, "n", "_from", "_ranks", F.floor(place * SPAN_PARTS).alias("_b")).agg(*_span_size()))
        sizes = cut.unionByName(singles.withColumnRenamed("_start", "_from").withColumn("_b", F.lit(0).cast("long")))
    near = singles.select(*groups, "n", "_start", "_ranks", F.col("_low").alias("_v"), "_c")
    if mixed:
        spans = spark.createDataFrame(mixed, wanted.schema).drop("_c")
        near = near.union(_within(values(mixed), spans, groups).groupBy(*groups, "n", "_start", "_ranks", "_v")
                          .agg(F.count(F.lit(1)).alias("_c")))
    inside = Window.partitionBy(*groups, "_start").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_start") + F.sum("_c").over(inside)
    picked = near.withColumn("_end", end).select(*groups, "n", "_v", F.explode(F.filter(
        "_ranks", lambda r: (r >= F.col("_end") - F.col("_c")) & (r < F.col("_end")))).alias("_rank"))
    return picked.groupBy(*groups, "n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("found"))


def exact_quantiles(long: DataFrame, groups: list[str], probs: list[float], value: str = "v") -> DataFrame:
    """``groups`` + ``n`` + ``q`` (array of quantiles in the order of ``probs``)
    over the non-NULL values of ``value`` per group; groups with no value are absent.

    The result equals ``percentile``: position p * (n - 1), interpolated
    between the neighbouring order statistics.
    """
    return _interpolated(order_statistics(long, groups, _neighbours(probs), value), groups, probs)


def _ends(n: Column, p: float) -> tuple[Column, Column, Column]:
    at = F.lit(float(p)) * (n - 1)
    return at, F.floor(at).cast("long"), F.ceil(at).cast("long")


def _neighbours(probs: list[float]) -> Callable[[Column], Column]:
    return lambda n: F.array_distinct(F.array(*[rank for p in probs for rank in _ends(n, p)[1:]]))


def _interpolated(found: DataFrame, groups: list[str], probs: list[float]) -> DataFrame:
    quantiles = []
    for p in probs:
        at, low, high = _ends(F.col("n"), p)
        lower, higher = F.col("found")[low].cast("double"), F.col("found")[high].cast("double")
        quantiles.append(F.when(low == high, lower).otherwise((high - at) * lower + (at - low) * higher))
    return found.select(*groups, "n", F.array(*quantiles).alias("q"))


def _sorted_values(column: pa.Array) -> np.ndarray:
    """The values that aren't NULL, in order and without negative zeros."""
    return np.sort(column.drop_null().to_numpy(zero_copy_only=False) + 0.0)


def _named_parts(parts: list[tuple], fields: list[str]) -> pa.RecordBatch:
    """One batch from (column name, array, ...) parts; a batch for each part would cost more than its values."""
    names, *arrays = zip(*parts)
    name_at = np.repeat(np.arange(len(names), dtype=np.int32), [len(a) for a in arrays[0]])
    return pa.RecordBatch.from_arrays([pa.array(names).take(pa.array(name_at)), *(pa.array(np.concatenate(a)) for a in arrays)],
                                      ["column_name", *fields])


def _buckets(v: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of ordered values: the buckets, and the number of values, the lowest and the highest in each."""
    bits = v.view(np.int64)
    # Turned this way, the bits of negative numbers have the order of the numbers too.
    bucket = np.where(bits < 0, np.iinfo(np.int64).min - bits, bits) >> COLUMN_BUCKET_SHIFT
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    end = np.append(first[1:], len(v))
    return bucket[first], end - first, v[first], v[end - 1]


def _merged(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The buckets of both, each once."""
    bucket, count, low, high = map(np.concatenate, zip(one, other))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    return (bucket[first], np.add.reduceat(count[order], first), np.minimum.reduceat(low[order], first),
            np.maximum.reduceat(high[order], first))


def _batch_sizes(batches: Iterator[pa.RecordBatch], most: int = MOST_BUCKETS) -> Iterator[pa.RecordBatch]:
    """Per column and bucket: the number of values, the lowest and the highest.

    Most batches of a column fall into the same buckets, so these are merged
    here: passed on batch by batch, they would be nearly as many as the values.
    """
    fields, held = ["_b", "_c", "_low", "_high"], {}
    for batch in batches:
        for name, column in zip(batch.schema.names, batch.columns):
            v = _sorted_values(column)
            if len(v):
                held[name] = _merged(held[name], _buckets(v)) if name in held else _buckets(v)
        if sum(len(sizes[0]) for sizes in held.values()) > most:
            yield _named_parts([(name, *sizes) for name, sizes in held.items()], fields)
            held = {}
    if held:
        yield _named_parts([(name, *sizes) for name, sizes in held.items()], fields)


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float], full_span: int = FULL_SPAN) -> DataFrame:
    """``column_name``, ``n`` and ``q`` as in ``exact_quantiles``, for number columns of ``df`` read as doubles."""
    ship_package(df.sparkSession)
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    sizes = (wide.mapInArrow(_batch_sizes, "column_name string, _b long, _c long, _low double, _high double")
             .groupBy("column_name", "_b").agg(F.sum("_c").alias("_c"), F.min("_low").alias("_low"), F.max("_high").alias("_high")))

    def values(spans: list) -> DataFrame:
        bounds = [(s["column_name"], s["_low"], s["_high"]) for s in spans]

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ordered = {name: _sorted_values(batch.column(name)) for name in batch.schema.names}
                parts = [(name, ordered[name][np.searchsorted(ordered[name], low):np.searchsorted(ordered[name], high, "right")])
                         for name, low, high in bounds]
                yield _named_parts(parts, ["_v"])

        return wide.select(*dict.fromkeys(name for name, *_ in bounds)).mapInArrow(pick, "column_name string, _v double")

    return _interpolated(_found_in(values, sizes, ["column_name"], _neighbours(probs), full_span), ["column_name"], probs)
