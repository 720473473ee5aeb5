"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_batches(df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def row_slices(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices whose last column holds about ``max_bytes``, one row at least."""
    column = batch.column(batch.num_columns - 1)
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + batch.num_rows + 1].astype(np.int64)
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def ship_file(spark: SparkSession, name: str, write: Callable[[str], None]) -> str:
    """Write a bounded file on the driver and copy it to every executor.

    Returns the name to give ``SparkFiles.get``.  Spark's own file server
    distributes it, so no folder has to be shared.
    """
    folder = tempfile.mkdtemp(prefix="loanlens-file-")
    unique = f"{os.path.basename(folder)}-{name}"
    write(os.path.join(folder, unique))
    spark.sparkContext.addFile(os.path.join(folder, unique))
    return unique


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, *,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``max_rows`` labelled documents (text, label) outside the held-out fifth.

    The choice is the rows with the smallest hash of their id, so it depends
    neither on order nor on partitioning, and its size bound lets the chosen
    ids be broadcast.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("_id").isNotNull() & ~held_out(F.col("_id")))
              .groupBy("_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    return (docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "_id").select("text", "label"))
