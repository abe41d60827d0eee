"""Graph walks over an edge DataFrame, as iterated joins and aggregates.

Every algorithm keeps its state (frontier, ranks, labels) as a DataFrame and
advances it with a join against the edge list and a grouped aggregate, so the
work is spread over the cluster like any other shuffle.  Each round's state is
written as Parquet under the session's checkpoint folder and read back, which
cuts the plan (a checkpointed DataFrame keeps its origin plan for statistics,
which grows with every round) and means a lost executor recomputes one round
only.  Round folders superseded by a later round are removed; they were made
by the same run.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import new_work_dir


class _Rounds:
    """Writes round states to fresh folders; drops the ones no longer read."""

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self.count = 0
        self.live: dict[str, str] = {}

    def cut(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{name}-{self.count:05d}"
        df.write.mode("errorifexists").parquet(path)
        previous = self.live.get(name)
        self.live[name] = path
        if previous is not None:
            self._remove(previous)
        return self.spark.read.parquet(path)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write without dropping the previous state of the same name."""
        self.count += 1
        path = f"{self.root}/{name}-{self.count:05d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)


def nodes_of(edges: DataFrame) -> DataFrame:
    """Distinct ``node`` values at either end of ``src``/``dst`` edges."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def bfs_hops(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Fewest directed edges from the ``node`` in ``start`` to every reachable node.

    ``edges`` has ``src``, ``dst``; returns ``node``, ``hops`` (0 for the start).
    """
    rounds = _Rounds(edges.sparkSession, "bfs")
    edges = rounds.keep(edges.select("src", "dst").distinct(), "edges")
    visited = rounds.cut(start.select("node", F.lit(0).alias("hops")), "visited")
    frontier = visited
    for hop in itertools.count(1):
        reached = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
        )
        frontier = rounds.cut(reached.select("node", F.lit(hop).alias("hops")), "frontier")
        if frontier.isEmpty():
            break
        visited = rounds.cut(visited.unionByName(frontier), "visited")
    return visited


def pagerank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 100,
    steps_per_round: int = 20,
) -> DataFrame:
    """Random-surfer rank over distinct directed ``src -> dst`` edges.

    The rank ``r`` solves ``r = (1-d)/N + d * (M r + s(r)/N)`` where ``s(r)`` is the
    rank held by nodes without out-edges and spread evenly over all nodes.  As the
    spread is uniform, like the teleport term, ``r`` is the normalized fixed point
    of ``x = 1/N + d * M x``, which needs no global sum per step: a step is one
    join with the edge weights and one aggregate per target.
    ``steps_per_round`` steps are chained in one job and written; iteration stops
    when a round changes ``x`` by less than ``tolerance`` (relative L1).
    ``nodes`` lists the nodes where some may have no edge; by default it is those of ``edges``.
    Returns ``node``, ``rank`` summing to 1.
    """
    spark = edges.sparkSession
    rounds = _Rounds(spark, "pagerank")
    edges = rounds.keep(edges.select("src", "dst").distinct(), "edges")
    nodes = rounds.keep(nodes_of(edges) if nodes is None else nodes, "nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_degree = edges.groupBy("src").agg((F.lit(1.0) / F.count(F.lit(1))).alias("w"))
    weighted = rounds.keep(edges.join(out_degree, "src").select("src", "dst", "w"), "weighted")
    zero = nodes.select("node", F.lit(0.0).alias("share"))
    x = rounds.cut(nodes.select("node", F.lit(1.0 / n).alias("x")), "x")
    for _ in range(max_rounds):
        current = x
        for _ in range(steps_per_round):
            pushed = current.join(weighted, current["node"] == weighted["src"]).select(
                F.col("dst").alias("node"), (F.col("x") * F.col("w")).alias("share")
            )
            current = zero.unionByName(pushed).groupBy("node").agg(
                (F.lit(1.0 / n) + F.lit(damping) * F.sum("share")).alias("x")
            )
        compared = current.join(x.withColumnRenamed("x", "__previous"), "node")
        updated = rounds.cut(compared, "x")
        totals = updated.agg(F.sum(F.abs(F.col("x") - F.col("__previous"))), F.sum("x")).first()
        x = updated.select("node", "x")
        if totals[0] is None or totals[0] <= tolerance * totals[1]:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds * steps_per_round} steps")
    total = x.agg(F.sum("x").alias("__total")).withColumn("__one", F.lit(1))
    return (
        x.withColumn("__one", F.lit(1))
        .join(F.broadcast(total), "__one")
        .select("node", (F.col("x") / F.col("__total")).alias("rank"))
    )


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Weakly connected components: ``node``, ``component`` (smallest node in it).

    Min-label propagation over undirected edges until no label changes.  ``nodes`` as in ``pagerank``.
    """
    undirected = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    rounds = _Rounds(edges.sparkSession, "components")
    undirected = rounds.keep(undirected, "edges")
    nodes = nodes_of(undirected) if nodes is None else nodes
    labels = rounds.cut(nodes.select("node", F.col("node").alias("component")), "labels")
    while True:
        offered = (
            labels.join(undirected, labels["node"] == undirected["src"])
            .select(F.col("dst").alias("node"), F.col("component").alias("offer"))
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        updated = rounds.cut(
            labels.join(offered, "node", "left").select(
                "node",
                F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("component"),
                (F.col("offer") < F.col("component")).alias("changed"),
            ),
            "labels",
        )
        changed = not updated.filter(F.col("changed")).isEmpty()
        labels = updated.drop("changed")
        if not changed:
            break
    return labels
