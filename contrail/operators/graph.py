"""Iterative graph algorithms over edge DataFrames.

Each algorithm is a loop of joins and aggregates. The loop state is
checkpointed to the shared checkpoint folder every round, so the lineage stays
short and a lost executor only recomputes the current round. The driver
only sees one small number per round to decide whether to stop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.spread import common_keys, join_values
from contrail.session import ensure_checkpoint_dir


def _persist(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(node, component) where component is the smallest node of its connected part.

    edges has string columns src and dst and is read as undirected. Each round
    every node takes the smallest label among itself and its neighbours, then
    jumps to its label's label, which shortens long chains quickly.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    adj = _persist(both.where(F.col("u") != F.col("v")).distinct())
    nodes = both.select(F.col("u").alias("node")).distinct()
    labels = _persist(nodes.withColumn("label", F.col("node")))
    for _ in range(max_rounds):
        offered = adj.join(labels, adj["u"] == labels["node"]).select(F.col("v").alias("node"), "label", F.lit(None).alias("old"))
        known = labels.select("node", "label", F.col("label").alias("old"))
        mins = _persist(known.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        # Every label is a node. That of a large part is shared by many nodes.
        hop = mins.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = join_values(mins, hop, "label", common_keys(mins, "label"))
        new = _persist(jumped.select("node", F.least("label", "next").alias("label"), "old"))
        labels = new.drop("old")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    return labels.select("node", F.col("label").alias("component"))


def bfs_hops(edges: DataFrame, source: str, max_rounds: int = 10_000) -> DataFrame:
    """(node, hops): fewest directed edges from source to each reachable node; source has 0."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    adj = _persist(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    present = edges.where((F.col("src") == source) | (F.col("dst") == source)).limit(1)
    visited = _persist(present.select(F.lit(source).alias("node"), F.lit(0).alias("hops")))
    frontier = visited.select("node")
    for k in range(1, max_rounds + 1):
        reached = frontier.join(adj, frontier["node"] == adj["src"]).select(F.col("dst").alias("node")).distinct()
        fresh = _persist(reached.join(visited, "node", "left_anti").withColumn("hops", F.lit(k)))
        if fresh.isEmpty():
            break
        visited = _persist(visited.unionByName(fresh))
        frontier = fresh.select("node")
    else:
        raise RuntimeError(f"breadth-first search did not finish in {max_rounds} rounds")
    return visited


# Per-node vectors up to this many nodes are broadcast in each round; beyond it the
# rounds use shuffled joins.
BROADCAST_NODES = 2_000_000
ROWS_PER_PARTITION = 2_000_000


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_rounds: int = 1000,
    rounds_per_check: int = 10,
) -> DataFrame:
    """(node, rank) for a weighted directed graph, ranks summing to 1.

    edges has src, dst and weight. A node without out-edges spreads its rank
    evenly over all nodes. With P the row-normalised transition matrix, the
    ranks x solve x = d P'x + s 1 for a scalar s (the teleport plus the
    dangling mass), so x is proportional to the solution z of z = 1 + d P'z.
    The loop iterates z, which needs no global sum per round, and normalises
    once at the end. It stops when the relative L1 change of a round falls
    below tolerance, which bounds the relative L1 error of the ranks by about
    tolerance * d / (1 - d).

    The transition table is hash-partitioned by destination once (with a
    zero-weight row per node, so every node is a group) and cached; a round
    then joins it with the vector and sums per destination without any
    shuffle. The vector, one value per node, is broadcast when the node count
    is at most BROADCAST_NODES; otherwise rounds use shuffled joins. The
    vector is checkpointed at each convergence check.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    w = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    nodes = _persist(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n_nodes = nodes.count()
    small = n_nodes <= BROADCAST_NODES

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df
    routes = _persist(
        w.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
        .unionByName(nodes.select(F.lit(None).cast("string").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p")))
    )
    # Partitions of about ROWS_PER_PARTITION transitions each, at most the session's shuffle width.
    width = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    parts = min(width, max(1, -(-routes.count() // ROWS_PER_PARTITION)))
    trans = routes.repartition(parts, "dst").cache()

    def step(cur: DataFrame) -> DataFrame:
        vec = side(cur)
        return (
            trans.join(vec, trans["src"] == vec["node"], "left")
            .groupBy(F.col("dst").alias("node"))
            .agg((F.lit(1.0) + F.lit(damping) * F.coalesce(F.sum(F.col("z") * F.col("p")), F.lit(0.0))).alias("z"))
        )

    z = _persist(nodes.select("node", F.lit(1.0).alias("z")))
    rounds = 0
    while rounds < max_rounds and n_nodes:
        cur = z
        for _ in range(max(1, rounds_per_check - 2)):
            cur = step(cur)
        a = _persist(cur)
        b = _persist(step(a))
        c = _persist(step(b))
        rounds += max(1, rounds_per_check - 2) + 2
        diffs = (
            c.withColumnRenamed("z", "zc")
            .join(side(b.withColumnRenamed("z", "zb")), "node")
            .join(side(a.withColumnRenamed("z", "za")), "node")
            .select((F.col("zb") - F.col("za")).alias("d1"), (F.col("zc") - F.col("zb")).alias("d2"), "zc")
        )
        row = diffs.agg(
            F.sum(F.col("d1") * F.col("d2")).alias("d12"),
            F.sum(F.col("d1") * F.col("d1")).alias("d11"),
            F.sum(F.abs("d2")).alias("change"),
            F.sum("zc").alias("total"),
        ).first()
        z = c
        if row is None or row["total"] is None or row["change"] <= tolerance * row["total"]:
            break
        if rounds >= max_rounds:
            raise RuntimeError(f"PageRank did not reach tolerance {tolerance} in {max_rounds} rounds")
        # The slowest error modes of z = 1 + dP'z decay by exactly d per round (one per closed
        # class of the graph). When the measured ratio of successive changes is d, the error is
        # that mode alone and one extrapolation removes it; otherwise (periodic classes give
        # -d and other roots) the plain iteration continues.
        ratio = row["d12"] / row["d11"] if row["d11"] else 0.0
        if abs(ratio - damping) < 1e-4 * damping:
            z = _persist(
                c.join(side(b.withColumnRenamed("z", "zb")), "node")
                .select("node", (F.col("z") + (F.col("z") - F.col("zb")) * F.lit(damping / (1 - damping))).alias("z"))
            )
    trans.unpersist()
    total = z.agg(F.sum("z")).scalar()
    return z.select("node", (F.col("z") / total).alias("rank"))


def earliest_arrivals(legs: DataFrame, source: str, start_at, min_connection_minutes: int, max_rounds: int = 10_000) -> DataFrame:
    """(node, arrival_at, legs): earliest time each node can be reached from source.

    legs has origin, destination, departure_at and arrival_at timestamps, and
    start_at is a Column of the same type. The traveller is at the source from
    start_at; a leg from another node can be
    taken when it departs at least min_connection_minutes after arriving there.
    Each round relaxes all legs once, as in Bellman-Ford over time.
    """
    spark = legs.sparkSession
    ensure_checkpoint_dir(spark)
    trips = _persist(legs.select("origin", "destination", "departure_at", "arrival_at"))
    best = _persist(
        spark.range(1).select(
            F.lit(source).alias("node"), start_at.alias("arrival_at"), F.lit(0).alias("legs"), F.lit(True).alias("is_source")
        )
    )
    for _ in range(max_rounds):
        ready = F.when(F.col("is_source"), F.col("b_at")).otherwise(
            F.timestamp_add("MINUTE", F.lit(min_connection_minutes), F.col("b_at"))
        )
        usable = trips.join(
            best.select(F.col("node"), F.col("arrival_at").alias("b_at"), F.col("legs").alias("b_legs"), "is_source"),
            trips["origin"] == F.col("node"),
        ).where(F.col("departure_at") >= ready)
        offers = usable.groupBy(F.col("destination").alias("node")).agg(
            F.min(F.struct(F.col("arrival_at"), (F.col("b_legs") + 1).alias("legs"))).alias("o")
        )
        merged = best.join(offers, "node", "full").select(
            "node",
            F.when(F.col("o").isNull() | (F.col("arrival_at").isNotNull() & (F.col("arrival_at") <= F.col("o.arrival_at"))),
                   F.struct("arrival_at", "legs")).otherwise(F.col("o")).alias("b"),
            F.coalesce("is_source", F.lit(False)).alias("is_source"),
        ).select("node", "b.arrival_at", "b.legs", "is_source")
        new = _persist(merged)
        improved = new.join(best.select("node", F.col("arrival_at").alias("old")), "node", "left").where(
            F.col("old").isNull() | (F.col("arrival_at") < F.col("old"))
        )
        best = new
        if improved.isEmpty():
            break
    else:
        raise RuntimeError(f"earliest arrivals did not settle in {max_rounds} rounds")
    return best.drop("is_source")


# Sources whose shortest paths one task follows side by side; its memory is this many values per edge.
SOURCES_PER_TASK = 16


def _sums_by(keys: np.ndarray, size: int):
    """A function that adds up the columns of a matrix that share a key, into `size` columns."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])

    def add(values: np.ndarray) -> np.ndarray:
        out = np.zeros((len(values), size))
        out[:, keys[order][starts]] = np.add.reduceat(values[:, order], starts, axis=1)
        return out

    return add


def path_dependencies(sources: np.ndarray, src: np.ndarray, dst: np.ndarray, nodes: int) -> np.ndarray:
    """For each node, the share of shortest paths from the sources to all other nodes that pass through it, added up.

    Paths are counted outwards, one step from all sources at a time. Then each node hands its dependency back to the
    nodes before it, in proportion to the paths that come from them.
    """
    into, out_of = _sums_by(dst, nodes), _sums_by(src, nodes)
    rows = np.arange(len(sources))
    depth = np.full((len(sources), nodes), -1)
    paths = np.zeros((len(sources), nodes))
    depth[rows, sources], paths[rows, sources] = 0, 1
    level = 0
    while (depth == level).any():
        reached = into(np.where(depth == level, paths, 0)[:, src])
        new = (depth < 0) & (reached > 0)
        level += 1
        depth[new], paths[new] = level, reached[new]
    depends = np.zeros_like(paths)
    for behind in range(level - 1, 0, -1):
        share = np.divide(1 + depends, paths, out=np.zeros_like(paths), where=depth == behind)
        depends += np.where(depth == behind - 1, paths * out_of(share[:, dst]), 0)
    depends[rows, sources] = 0
    return depends.sum(axis=0)


def betweenness(edges: DataFrame, sources_per_task: int = SOURCES_PER_TASK) -> DataFrame:
    """(node, betweenness) for a directed graph without weights: for how many pairs of other nodes the shortest path runs through a node.

    Where a pair has several shortest paths, the node gets the share that passes through it. edges has string columns
    src and dst; repeated edges count once and loops don't. The sources are dealt to tasks, and every task gets the edges.
    """
    both = F.explode(F.array("src", "dst")).alias("node")
    nodes = edges.select(both).distinct()
    routes = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    tasks = -(-max(1, nodes.count()) // sources_per_task)
    dealt = nodes.withColumn("task", F.pmod(F.xxhash64("node"), F.lit(tasks)).cast("int"))
    every = routes.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))

    def run(sources: pa.Table, links: pa.Table) -> pa.Table:
        ends = [links.column(c).to_numpy() for c in ("src", "dst")]
        names, index = np.unique(np.concatenate(ends).astype(str), return_inverse=True)
        src, dst = np.split(index, 2)
        linked = np.isin(names, sources.column("node").to_numpy().astype(str))
        total = path_dependencies(np.flatnonzero(linked), src, dst, len(names)) if linked.any() else np.zeros(len(names))
        return pa.table({"node": pa.array(names.tolist(), pa.string()), "through": pa.array(total, pa.float64())})

    sums = dealt.groupBy("task").cogroup(every.groupBy("task")).applyInArrow(run, "node string, through double").groupBy("node").agg(F.sum("through").alias("through"))
    return nodes.join(sums, "node", "left").select("node", F.coalesce("through", F.lit(0.0)).alias("betweenness"))
