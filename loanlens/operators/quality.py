"""Data-quality checks: table shape, repeated rows and keys, orphan references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions import count_where
from loanlens.operators.profile import NUMERIC_TYPES


def table_overview(df: DataFrame, table: str) -> DataFrame:
    """Rows, columns, columns by type and the label column (first name ending in 'target')."""
    fields = df.schema.fields
    numeric = sum(isinstance(f.dataType, NUMERIC_TYPES) for f in fields)
    text = sum(isinstance(f.dataType, T.StringType) for f in fields)
    label = next((f.name for f in fields if f.name.lower().endswith("target")), None)
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table"), "rows", F.lit(len(fields)).alias("columns"),
        F.lit(numeric).alias("numeric_columns"), F.lit(text).alias("text_columns"),
        F.lit(len(fields) - numeric - text).alias("other_columns"),
        F.lit(label).cast("string").alias("label_column"))


def duplicate_report(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows, repeated identical rows, repeated key values and the rows carrying them.

    Identical rows are counted by grouping on the whole row (NULLs compare
    equal, and NaN equals NaN); keys by grouping on the key, with partial
    aggregation so a hot key is pre-counted in every task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    rows = per_row.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    rep = per_key.agg(count_where(F.col("c") > 1).alias("repeated_keys"),
                      F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("rows_on_repeated_keys"))
    return rows.crossJoin(rep).select(
        F.lit(table).alias("table"), F.lit(",".join(keys)).alias("key_columns"), "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_keys",
        F.col("rows_on_repeated_keys").cast("bigint").alias("rows_on_repeated_keys"))


def orphan_report(child: DataFrame, child_key: str, parents: list[DataFrame], link: str) -> DataFrame:
    """Child rows, NULL keys, orphan rows and orphan keys of one key link.

    Child keys are counted first (one row per key), then matched against the
    distinct parent keys, so the join sees each key once on each side.
    """
    ctype = child.schema[child_key].dataType
    parent_keys = None
    same = True
    for p in parents:
        col = p.columns[0]
        same = same and p.schema[col].dataType == ctype
        k = p.select(F.col(col).alias("_k"))
        parent_keys = k if parent_keys is None else parent_keys.unionByName(k)
    parent_keys = parent_keys.where(F.col("_k").isNotNull()).distinct().withColumn("_found", F.lit(True))
    counts = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("c"))
    j = counts.join(parent_keys, "_k", "left")
    orphan = F.col("_k").isNotNull() & F.col("_found").isNull()
    return j.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("c"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        count_where(orphan).alias("orphan_keys"),
    ).select(F.lit(link).alias("link"), "child_rows", "null_keys", "orphan_rows", "orphan_keys",
             F.lit(same).alias("same_type"))
