"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import ensure_checkpoint_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Columns node, component: the smallest node reachable from each node of ``edges`` (a, b).

    Every edge points from a node to a smaller parent.  A round first lifts
    each parent to its own smallest parent, then ties all parents of a node to
    the smallest of them, which halves path lengths.  Minima are combined
    before the shuffle and the joins stream the large side, so a node with very
    many neighbours is no bottleneck.  Each round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.
    Self-loops and null ends are ignored; nodes without a link have no row.
    """
    ensure_checkpoint_dir(spark)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
             .distinct().checkpoint())
    before = None
    while True:
        lowest = edges.groupBy("node").agg(F.min("parent").alias("low"))
        lifted = (edges.join(lowest.withColumnRenamed("node", "parent"), "parent", "left")
                  .select("node", F.coalesce("low", "parent").alias("parent")).distinct())
        root = lifted.groupBy("node").agg(F.min("parent").alias("low"))
        tied = lifted.join(root, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("parent")),
            F.struct(F.col("parent").alias("node"), F.col("low").alias("parent")))).alias("e")).select("e.*")
        edges = tied.where("node <> parent").distinct().checkpoint()
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("parent").alias("node")).distinct()
    return edges.select("node", F.col("parent").alias("component")).union(roots.select("node", "node"))
