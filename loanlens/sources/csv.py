"""CSV input of the lending tables, as delivered by upstream exports.

Columns are read as text and cast to the declared schema, so nothing is
inferred.  Missing-value tokens (the usual spreadsheet and dataframe
spellings) become NULL before the cast; 'XNA' is a real category and is
kept.  Each file is read by its own needs: as Latin-1 if it is not valid UTF-8,
and by one task only if quoted texts hold line breaks; all others are split.
"""

from __future__ import annotations

import logging
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loanlens.sources.tables import read_table, table_schema

log = logging.getLogger(__name__)

# Text read as missing: the default missing-value spellings of pandas' CSV reader.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Header repairs of delivered files: delivered name -> name used downstream.
HEADER_REPAIRS = {"tSK_ID_CURR": "SK_ID_CURR"}


def reading_plan(spark: SparkSession, path: str) -> list[tuple[list[str], str, bool]]:
    """How to read the files below ``path``: groups of (files, encoding, whether quoted line breaks occur).

    One pass over the lines looks at each file by itself.  A quoted line break
    leaves an odd number of quotes on a line; files without any can be split
    over tasks.  Files whose headers differ are in different groups, as their
    columns may stand in another order.
    """
    value = F.col("value")
    quotes = F.length(value) - F.length(F.translate(value, '"', ""))
    files = (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
             .groupBy("file").agg(F.bool_or(~F.is_valid_utf8(value)).alias("latin"), F.bool_or(quotes % 2 == 1).alias("breaks"),
                                  F.min_by("value", "at").alias("header")).collect())
    groups: dict[tuple, list[str]] = {}
    for f in sorted(files):
        groups.setdefault((f.header, f.latin, f.breaks), []).append(unquote(f.file))
    return [(names, "ISO-8859-1" if latin else "UTF-8", breaks) for (_, latin, breaks), names in groups.items()]


def read_csv(spark: SparkSession, path: str, schema: T.StructType, renames: dict | None = None,
             na_tokens=NA_TOKENS, unreadable: str | None = None) -> DataFrame:
    """A headed CSV cast to ``schema``; columns of the schema missing from the
    file are NULL, extra file columns are dropped.  So are texts that don't fit
    their column's type; a column ``unreadable`` lists the names of those columns."""
    renames = HEADER_REPAIRS if renames is None else renames
    plan = reading_plan(spark, path) or [([path], "UTF-8", False)]
    return reduce(DataFrame.union, [_read_files(spark, *group, schema, renames, na_tokens, unreadable) for group in plan])


def _read_files(spark: SparkSession, files: list[str], encoding: str, breaks: bool, schema: T.StructType, renames: dict,
                na_tokens, unreadable: str | None) -> DataFrame:
    raw = spark.read.option("header", True).option("encoding", encoding).option("multiLine", breaks).option("escape", '"').csv(files)
    raw = raw.withColumnsRenamed({k: v for k, v in renames.items() if k in raw.columns})
    cols, bad = [], []
    for f in schema.fields:
        name = renames.get(f.name, f.name)
        if name not in raw.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(name))
            continue
        text = F.col(name)
        cleaned = F.when(~text.isin(*na_tokens), text)
        if isinstance(f.dataType, T.IntegralType):
            cleaned = F.regexp_replace(F.trim(cleaned), r"\.0*$", "")  # whole numbers are often exported as 5.0
        cast = cleaned if isinstance(f.dataType, T.StringType) else F.trim(cleaned).try_cast(f.dataType)
        cols.append(cast.alias(name))
        if not isinstance(f.dataType, T.StringType):
            bad.append(F.when(cleaned.isNotNull() & cast.isNull(), F.lit(name)))
    if unreadable:
        cols.append(F.array_compact(F.array(*bad)).cast("array<string>").alias(unreadable))
    return raw.select(*cols)


def read_csv_table(spark: SparkSession, path: str, name: str, unreadable: str | None = None) -> DataFrame:
    """One of the lending tables from CSV, with its declared schema."""
    return read_csv(spark, path, table_schema(name), unreadable=unreadable)


def read_upload(spark: SparkSession, folder: str, name: str, unreadable: str | None = None) -> DataFrame | None:
    """An uploaded table, ``name``.csv or else ``name``.parquet; None (with a
    warning) when it is absent or empty.  ``unreadable`` is as in ``read_csv``, for CSV only."""
    for read in (lambda: read_csv_table(spark, f"{folder.rstrip('/')}/{name}.csv", name, unreadable),
                 lambda: read_table(spark, folder, name)):
        try:
            df = read()
            if not df.isEmpty():
                return df
            log.warning("%s is empty and is skipped", name)
            return None
        except AnalysisException:
            continue
    log.warning("%s is absent and is skipped", name)
    return None
