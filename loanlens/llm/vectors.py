"""Near-copies among embedding vectors, found by searching a flat neighbour graph."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read
from loanlens.llm.components import connected_components
from loanlens.session import ensure_checkpoint_dir, ship_package

MIN_COSINE = 0.93
# Searched together: at most about this many vectors.  Built together: about this many.
REGION_ROWS, SHARD_ROWS = 8_000, 1_000
# Vectors are indexed in this many nearest shards, and in this many nearest regions if their label has several.
OVERLAP = 2
# Neighbours kept by pruning, nearest vectors looked at for them, and how much nearer to a
# neighbour than to the vector itself a candidate must be to be left out.
DEGREE, NEAREST, SLACK = 16, 48, 1.2
# Nodes a search keeps as its best so far; audited queries per region, and the recall they must show.
# Links must survive two steps, meeting in a region and being found there: 0.99 each makes 0.98.
BEAM, AUDIT_ROWS, MIN_RECALL = 24, 64, 0.99
# Vectors compared with their whole label to see how many regions a search must enter.
LABEL_AUDIT_ROWS = 2_048
# The search also follows nodes this much below the wanted cosine.
RANGE_MARGIN = 0.15
# Cluster centres are a sample of this many vectors.
MAX_CENTRES = 1_024


def unit_rows(vectors) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; scaling first keeps squares finite."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_graph(x: np.ndarray) -> list[np.ndarray]:
    """Out-neighbours of each row: its nearest rows, without those that an already chosen one leads to."""
    n = len(x)
    near, out = min(NEAREST, n - 1), []
    for start in range(0, n, 512):
        rows = np.arange(start, min(start + 512, n))
        cosine = x[rows] @ x.T
        cosine[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-cosine, max(near - 1, 0), axis=1)[:, :near]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(cosine, found, 1), axis=1, kind="stable"), 1)
        far = 1 - np.take_along_axis(cosine, found, 1)
        alive, chosen = np.ones(found.shape, bool), np.zeros(found.shape, bool)
        for _ in range(min(DEGREE, near)):
            first = alive.argmax(axis=1)
            some = np.flatnonzero(alive[np.arange(len(rows)), first])
            if not some.size:
                break
            chosen[some, first[some]] = True
            apart = 1 - np.einsum("ijk,ik->ij", x[found[some]], x[found[some, first[some]]])
            alive[some] &= SLACK * apart > far[some]
            alive[some, first[some]] = False
        out += [f[c] for f, c in zip(found, chosen)]
    return out


class FlatGraph:
    """Adjacency lists over rows of vectors, searched from the medoids of the shards it was built on."""

    def __init__(self, x: np.ndarray, lists: list[np.ndarray], medoids: np.ndarray):
        self.x, self.medoids = x, medoids
        self.start = np.append(0, np.cumsum([len(a) for a in lists]))
        self.to = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)

    def search(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of cosine ``least`` or more.

        Greedy steps follow every node that is among a query's ``beam`` best so
        far; once in reach, all nodes near the wanted range are followed too.
        """
        n = len(self.x)
        seen = np.zeros((len(queries), n), bool)
        pool = np.full((len(queries), beam), -np.inf)
        q = np.repeat(np.arange(len(queries)), len(self.medoids))
        node = np.tile(self.medoids, len(queries))
        hits = []
        while q.size:
            fresh = np.unique(q * n + node)
            fresh = fresh[~seen.ravel()[fresh]]
            q, node = fresh // n, fresh % n
            seen[q, node] = True
            cosine = np.einsum("ij,ij->i", queries[q], self.x[node])
            inside = cosine >= least
            hits.append((q[inside], node[inside]))
            order = np.lexsort((-cosine, q))
            place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
            top = order[place < beam]
            new = np.full(pool.shape, -np.inf)
            new[q[top], place[place < beam]] = cosine[top]
            pool = -np.partition(-np.concatenate([pool, new], axis=1), beam - 1, axis=1)[:, :beam]
            follow = (cosine >= pool.min(axis=1)[q]) | (cosine >= least - RANGE_MARGIN)
            q, node = q[follow], node[follow]
            size = self.start[node + 1] - self.start[node]
            ends = np.cumsum(size)
            at = np.repeat(self.start[node] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
            q, node = np.repeat(q, size), self.to[at]
        return tuple(np.concatenate(c) for c in zip(*hits))

    def links(self, queries: np.ndarray, least: float) -> np.ndarray:
        """Boolean matrix queries x nodes of cosine ``least`` or more.

        A sample of the queries is compared with every node; while the search
        finds too few of those pairs, it is repeated with a wider beam.
        """
        audit = np.random.default_rng(len(queries)).permutation(len(queries))[:AUDIT_ROWS]
        true = queries[audit] @ self.x.T >= least
        beam = min(BEAM, len(self.x))
        while beam < len(self.x):
            q, node = self.search(queries[audit], least, beam)
            found = np.zeros(true.shape, bool)
            found[q, node] = True
            if (found & true).sum() >= MIN_RECALL * true.sum():
                break
            beam = min(beam * 2, len(self.x))
        linked = np.zeros((len(queries), len(self.x)), bool)
        for start in range(0, len(queries), 256):
            if beam == len(self.x):
                linked[start:start + 256] = queries[start:start + 256] @ self.x.T >= least
            else:
                q, node = self.search(queries[start:start + 256], least, beam)
                linked[start + q, node] = True
        return linked


def near_vectors(spark: SparkSession, vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", min_cosine: float = MIN_COSINE, region_rows: int = REGION_ROWS,
                 shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors of the same label (not null) and length are linked at a cosine of
    ``min_cosine`` or more; ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id reachable.  Null and zero
    vectors, and those with null or non-finite components, link with nothing;
    so do rows without an id.

    Equal vectors count as one node with a weight.  Nodes go to overlapping
    cluster shards; each shard gets a pruned neighbour graph, the lists of a
    node from all its shards are united, and every node searches the united
    graph of its region from the shard medoids, with the recall audited.
    Every link reported has been verified in double precision.  A label with
    many vectors is split into overlapping regions, and a region that is still
    too large into pairs of parts, so no task holds more than about
    ``region_rows`` nodes and as many queries.  Vectors also search regions
    that they are not indexed in, as far out as a comparison of sampled vectors
    with their whole label asks for.
    """
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    v = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).cast("string").alias("label"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & ~F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))) & F.exists(v, lambda c: c != 0))
    rows = rows.withColumn("vector", F.when(usable, v))
    nodes = (rows.where("vector is not null").groupBy("label", "vector")
             .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint())
    centres = [np.array(r.vector) for r in nodes.orderBy(F.xxhash64("node")).limit(MAX_CENTRES).select("vector").collect()]
    sizes = nodes.groupBy("label", F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    sized = nodes.withColumn("length", F.size("vector")).join(sizes, ["label", "length"])
    reach = _reach(sized, centres, region_rows, min_cosine)
    placed = _nearest(sized, centres, region_rows, "regions", reach)

    keys = ["label", "length", "region", "part", "queries"]
    at_home, task_rows = F.col("rank") < OVERLAP, OVERLAP * region_rows
    entered = placed.select("*", F.posexplode("regions").alias("rank", "region")).drop("n")
    crowd = entered.groupBy("label", "length", "region").agg(
        F.count_if(at_home).alias("n"), F.ceil(F.count_if(at_home) / task_rows).cast("int").alias("parts"),
        F.ceil(F.count_if(~at_home) / task_rows).cast("int").alias("guest_parts")).where("n > 0")
    entered = entered.join(crowd, ["label", "length", "region"])
    every = entered.where(at_home).withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    indexed = _nearest(every, centres, shard_rows, "shards")
    lists = (indexed.select("label", "length", "region", "own", "node", "vector", F.explode("shards").alias("shard"))
             .groupBy("label", "length", "region", "own", "shard")
             .applyInPandas(_build, "label string, length int, region int, own int, node long, near array<long>, medoid boolean"))
    united = lists.groupBy("label", "length", "region", "own", "node").agg(
        F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"), F.max("medoid").alias("medoid"))
    graph = every.join(united, ["label", "length", "region", "own", "node"], "left")
    # part i is searched by the queries of every part j, and by the guests, whose parts are numbered after those
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    asking = F.explode(F.sequence(F.lit(0), F.col("parts") + F.col("guest_parts") - 1)).alias("other")
    index_side = graph.select("*", asking).select("*", F.col("own").alias("part"), F.col("other").alias("queries"), F.lit(True).alias("indexed"))
    query_side = graph.select("*", other).where("other <> own").select(
        "*", F.col("other").alias("part"), F.col("own").alias("queries"), F.lit(False).alias("indexed"))
    sides = index_side.union(query_side)
    if reach:
        guests = entered.where(~at_home).withColumn(
            "own", (F.col("parts") + F.pmod(F.xxhash64("node"), F.col("guest_parts"))).cast("int"))
        sides = sides.unionByName(guests.select("*", other).select(
            "*", F.col("other").alias("part"), F.col("own").alias("queries"), F.lit(False).alias("indexed")), allowMissingColumns=True)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        return _search(group, min_cosine)

    found = sides.groupBy(*keys).applyInPandas(search, "node long, n long, root long").checkpoint()
    components = connected_components(spark, found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = (nodes.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
              .join(components, "node", "left").select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                                       F.coalesce("component", "node").alias("component_id")))
    return rows.join(linked, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _centres_by_length(centres: list[np.ndarray]) -> dict[int, np.ndarray]:
    return {len(c): unit_rows([x for x in centres if len(x) == len(c)]) for c in centres}


def _nearest(rows: DataFrame, centres: list[np.ndarray], cell_rows: int, name: str, reach: float = 0.0) -> DataFrame:
    """``rows`` with the numbers of the ``OVERLAP`` nearest of as many centres as n / ``cell_rows`` asks for.

    Centres whose cosine is at most ``reach`` below that of the nearest follow them.
    """
    by_length = _centres_by_length(centres)

    @F.pandas_udf("array<int>")
    def nearest(vector: pd.Series, n: pd.Series) -> pd.Series:
        out = []
        for v, size in zip(vector, n):
            known = by_length.get(len(v), np.zeros((0, len(v))))[:-(-size // cell_rows)]
            if len(known) <= 1:
                out.append([0])
            else:
                cosine = known @ unit_rows([v])[0]
                order = np.argsort(-cosine, kind="stable")
                near = np.count_nonzero(cosine >= cosine[order[0]] - reach) if reach else 0
                out.append(order[:max(OVERLAP, near)].tolist())
        return pd.Series(out)

    return rows.withColumn(name, nearest("vector", "n"))


def _gaps(near_a: np.ndarray, near_b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The reach, in hundredths, at which row i of a and row j of b meet: one enters a region the other is indexed in.

    Given are the cosines of all rows with all centres.
    """
    gaps = []
    for mine, theirs, p, q in ((near_a, near_b, i, j), (near_b, near_a, j, i)):
        best = -np.sort(-mine, axis=1)[:, :OVERLAP]
        homes = np.argsort(-theirs, axis=1, kind="stable")[:, :OVERLAP]
        at = mine[p[:, None], homes[q]].max(axis=1)
        gaps.append(np.where(at >= best[p, -1], 0.0, best[p, 0] - at))
    return np.ceil(100 * np.minimum(*gaps)).astype(int)


def _reach(sized: DataFrame, centres: list[np.ndarray], region_rows: int, least: float) -> float:
    """How far below the cosine of its nearest centre a vector must enter regions to meet what it is linked with.

    Sampled vectors are compared with their whole label, and the reach is the
    smallest, in hundredths, at which every sampled label shows the wanted
    recall.  Links can be too rare for a sample, so each sampled vector also
    counts one made partner at just the wanted cosine, in the direction of
    another vector of its label.  Labels of few regions need no reach: any two
    of their vectors have a region in common.
    """
    sample = (sized.where(F.col("n") > (2 * OVERLAP - 1) * region_rows).orderBy(F.xxhash64("node", F.lit("audit")), "node")
              .limit(LABEL_AUDIT_ROWS).select("label", "length", "n", "node", "vector").toPandas())
    if sample.empty:
        return 0.0
    by_length, asked, counts = _centres_by_length(centres), {}, []
    for (label, length), rows in sample.groupby(["label", "length"]):
        x, known = unit_rows(rows.vector), by_length.get(length, np.zeros((1, length)))[:-(-rows.n.iloc[0] // region_rows)]
        asked[label, length] = x, rows.node.to_numpy(), known
        aside = np.roll(x, 1, axis=0)
        aside = aside - np.einsum("ij,ij->i", aside, x)[:, None] * x
        size = np.linalg.norm(aside, axis=1)
        some = size > 1e-6
        made = least * x[some] + np.sqrt(max(0.0, 1 - least * least)) * aside[some] / size[some, None]
        each = np.arange(len(made))
        counts.append(pd.DataFrame({"label": label, "length": length, "pairs": 1,
                                    "gap": _gaps(x[some] @ known.T, made @ known.T, each, each)}))

    def compare(batches):
        for batch in batches:
            for key, rows in batch.groupby(["label", "length"]):
                if key not in asked:
                    continue
                queries, node, known = asked[key]
                for start in range(0, len(rows), 1_000):
                    part = rows[start:start + 1_000]
                    x = unit_rows(part.vector)
                    i, j = np.nonzero((queries @ x.T >= least) & (node[:, None] != part.node.to_numpy()))
                    if i.size:
                        gap, pairs = np.unique(_gaps(queries @ known.T, x @ known.T, i, j), return_counts=True)
                        yield pd.DataFrame({"label": key[0], "length": key[1], "gap": gap, "pairs": pairs})

    real = (sized.where(F.col("n") > (2 * OVERLAP - 1) * region_rows).select("label", "length", "node", "vector")
            .mapInPandas(compare, "label string, length int, gap int, pairs long")
            .groupBy("label", "length", "gap").agg(F.sum("pairs").alias("pairs")))
    counts.append(real.toPandas())
    reach = 0.0
    for _, rows in pd.concat(counts).groupby(["label", "length"]):
        by_gap = rows.groupby("gap").pairs.sum().sort_index().cumsum()
        reach = max(reach, by_gap.index[(by_gap >= MIN_RECALL * by_gap.iloc[-1]).argmax()] / 100)
    return float(reach)


def _build(group: pd.DataFrame) -> pd.DataFrame:
    """The pruned graph of one shard, with reverse edges, and its medoid."""
    x, node = unit_rows(group.vector), group.node.to_numpy()
    lists = pruned_graph(x) if len(x) > 1 else [np.zeros(0, np.int64)]
    back: list[list[int]] = [[] for _ in lists]
    for i, near in enumerate(lists):
        for j in near:
            back[j].append(i)
    out = group[["label", "length", "region", "own", "node"]].copy()
    out["near"] = [node[np.union1d(a, np.array(b, np.int64)).astype(np.int64)] for a, b in zip(lists, back)]
    out["medoid"] = np.arange(len(x)) == (x @ x.sum(0)).argmax()
    return out


def _search(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links found by the queries of one part among the indexed nodes of another: counts and a spanning forest."""
    group = group.sort_values("node")
    index = group[group.indexed]
    same = group.part.iloc[0] == group["queries"].iloc[0]
    guests = group["queries"].iloc[0] >= group.parts.iloc[0]
    asked = index if same else group[~group.indexed]
    if not len(index) or not len(asked):
        return pd.DataFrame({"node": [], "n": [], "root": []}, dtype="int64")
    node, query = index.node.to_numpy(), asked.node.to_numpy()
    places = {n: i for i, n in enumerate(node.tolist())}
    lists = [np.array([places[m] for m in near], np.int64) for near in index.near]
    graph = FlatGraph(unit_rows(index.vector), lists, np.flatnonzero(index.medoid.to_numpy(bool)))
    linked = graph.links(unit_rows(asked.vector), least)
    if same:
        linked |= linked.T
        np.fill_diagonal(linked, False)
    counted = linked
    if max(map(len, group.regions)) > 1:  # a pair that meets in several regions counts in the first
        counted, region = linked.copy(), group.region.iloc[0]
        homes, entered = {}, {}
        for j, regions in enumerate(index.regions):
            for rank, r in enumerate(regions):
                if r < region:
                    entered.setdefault(r, np.zeros(len(index), bool))[j] = True
                    if rank < OVERLAP:
                        homes.setdefault(r, np.zeros(len(index), bool))[j] = True
        for i, regions in enumerate(asked.regions):
            for rank, r in enumerate(regions):
                if r in (met := entered if rank < OVERLAP else homes):
                    counted[i] &= ~met[r]
    ends = np.concatenate([query, node])
    order, label = np.unique(ends, return_inverse=True)
    root = np.arange(len(order))
    a, b = label[:len(query)], label[len(query):]
    for i in range(len(query)):
        joined = np.unique(np.append(root[b[linked[i]]], root[a[i]]))
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    # guests are searched for by nobody here, so their links count for both ends
    back = [pd.DataFrame({"node": node, "n": asked.copies.to_numpy() @ counted, "root": node})] if guests else []
    return pd.concat([
        *back, pd.DataFrame({"node": query, "n": counted @ index.copies.to_numpy(), "root": query}),
        pd.DataFrame({"node": order, "n": 0, "root": order[root]})[root != np.arange(len(order))]])


def vector_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding vector."""
    return near_vectors(spark, read(spark, data_dir, "embeddings"))
