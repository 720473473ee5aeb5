"""Deal rows out over tasks so that the share of one task doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task holds while it drops copies or puts a loan's records in order.
TASK_ROWS = 500_000


def spread(df: DataFrame, *keys: str, task_rows: int = TASK_ROWS, n_rows: int | None = None) -> DataFrame:
    """``df`` partitioned by ``keys`` into parts of ``task_rows`` rows or less on average.

    Repayment records compress so well that a partition sized by its bytes can
    hold many millions of them.  The rows are therefore counted first, which
    reads no column of a stored table.  ``n_rows`` is their number where it is known.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-(df.count() if n_rows is None else n_rows) // task_rows))
    return df.repartition(parts, *keys)
