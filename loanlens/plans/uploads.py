"""Take in uploaded files: typed tables, and a report of what arrived."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.session import run_path
from loanlens.sources.csv import read_upload
from loanlens.sources.tables import HISTORY_TABLES


log = logging.getLogger(__name__)


def column_report(df: DataFrame) -> DataFrame:
    """``column_name``, ``rows``, ``missing`` and the exact number of ``distinct_values`` per column; 0 equals -0.

    Numbers are counted as numbers, since writing each one out as a text takes longer than all the rest.
    """
    kinds: dict[str, list[str]] = {}
    for f in df.schema.fields:
        kind = "bigint" if isinstance(f.dataType, T.IntegralType) else "double" if isinstance(f.dataType, T.DoubleType) else "string"
        kinds.setdefault(kind, []).append(f.name)
    counts = []
    for kind, names in kinds.items():
        values = df.select(*[F.col(c).cast(kind).alias(c) for c in names]).unpivot([], names, "column_name", "v")
        counts.append(values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
                      .select("column_name", F.col("v").isNull().alias("absent"), "n"))
    return reduce(DataFrame.union, counts).groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("absent"), F.col("n"))), F.lit(0)).alias("missing"),
        F.count_if(~F.col("absent")).alias("distinct_values"))


UNREADABLE = "UNREADABLE_COLUMNS"


def unreadable_cells(uploaded: DataFrame) -> DataFrame:
    """``column_name`` and the number of ``unreadable`` cells, whose text doesn't fit the column's type."""
    return uploaded.select(F.explode(UNREADABLE).alias("column_name")).groupBy("column_name").agg(F.count("*").alias("unreadable"))


def ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write each uploaded table with its declared types and report its columns.

    ``application_test`` is required; history tables that are absent or empty
    are skipped with a warning.  Cells whose text doesn't fit their column's
    type are NULL in the typed table, which names the columns for each row in
    ``UNREADABLE_COLUMNS``; they raise a warning and don't count as missing.
    """
    reports = []
    for name in ("application_test", *HISTORY_TABLES):
        uploaded = read_upload(spark, folder, name, UNREADABLE)
        if uploaded is None:
            if name == "application_test":
                raise ValueError("the application table is absent or empty")
            continue
        path = run_path(spark, folder, "uploads", name)
        uploaded.write.parquet(path)
        typed = spark.read.parquet(path)
        report = column_report(typed.drop(UNREADABLE))
        if UNREADABLE in typed.columns:
            bad = {r.column_name: r.unreadable for r in unreadable_cells(typed).collect()}  # a row for each column at most
            for column, n in sorted(bad.items()):
                log.warning("%s: %d cells of %s don't fit its type", name, n, column)
                report = report.withColumn("missing", F.col("missing") - F.when(F.col("column_name") == column, n).otherwise(0))
        reports.append(report.select(F.lit(name).alias("table"), "*"))
    return reduce(DataFrame.union, reports)
