"""Iterative graph operators over reply links: thread roots by pointer doubling and user
communities by large-star/small-star edge rewriting.

Each round is a few joins and aggregates; the number of rounds grows with the logarithm
of the chain length (roots) or with the squared logarithm of the vertex count
(communities), not with data volume. Every round's state is checkpointed to the session's
checkpoint folder, which cuts lineage and lets a job survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalstream.session import work_root


def _checkpoint(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def thread_roots(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``message_id, root_id, depth`` for nodes ``message_id, parent_id``.

    A node whose parent is null or not a node is a root (depth 0). Others follow parents
    by pointer doubling: each round an unresolved node jumps to its pointer's pointer
    (adding distances) or, when its pointer is resolved, takes that root and depth. A
    round that resolves nothing proves the rest enter cycles; they get null root and depth.
    """
    ids = nodes.select(F.col("message_id").alias("parent_id")).distinct()
    # Most messages answer none; joined on their null parent, all of them would meet in one task.
    linked = nodes.where("parent_id is not null").join(ids.withColumn("_known", F.lit(True)), "parent_id", "left")
    linked = linked.unionByName(nodes.where("parent_id is null").withColumn("_known", F.lit(None).cast("boolean")))
    is_root = F.col("parent_id").isNull() | F.col("_known").isNull()
    state = _checkpoint(
        linked.select(
            "message_id",
            F.when(~is_root, F.col("parent_id")).alias("ptr"),
            F.when(~is_root, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
            F.when(is_root, F.col("message_id")).alias("root_id"),
            F.when(is_root, F.lit(0)).alias("depth"),
        )
    )
    unresolved = state.where(F.col("root_id").isNull()).count()
    for _ in range(max_rounds):
        if unresolved == 0:
            break
        look = state.select(
            F.col("message_id").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("dist").alias("dist2"),
            F.col("root_id").alias("root2"), F.col("depth").alias("depth2"),
        )
        todo = state.where(F.col("root_id").isNull()).join(look, "ptr", "left")
        done_now = F.col("root2").isNotNull()
        stepped = todo.select(
            "message_id",
            F.when(~done_now, F.col("ptr2")).alias("ptr"),
            F.when(~done_now, F.col("dist") + F.col("dist2")).otherwise(F.col("dist")).alias("dist"),
            F.when(done_now, F.col("root2")).alias("root_id"),
            F.when(done_now, F.col("dist") + F.col("depth2")).alias("depth"),
        )
        state = _checkpoint(state.where(F.col("root_id").isNotNull()).unionByName(stepped))
        left = state.where(F.col("root_id").isNull()).count()
        if left == unresolved:
            break
        unresolved = left
    else:
        if unresolved:
            raise RuntimeError(f"thread roots did not converge in {max_rounds} rounds")
    return state.select("message_id", "root_id", F.col("depth").cast("int").alias("depth"))


def _undirected(edges: DataFrame) -> DataFrame:
    there, back = F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.where(F.col("src") != F.col("dst")).select(F.inline(F.array(there, back))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest id of the node's closed
    neighbourhood."""
    m = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return e.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(smaller: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. ``smaller`` has only
    edges to smaller ids."""
    m = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    # The smallest neighbour needs no link to itself; its row links the node.
    linked = F.when(F.col("dst") == F.col("m"), F.col("src")).otherwise(F.col("dst"))
    return smaller.join(m, "src").select(linked.alias("src"), F.col("m").alias("dst"))


def _both_stars(e: DataFrame) -> DataFrame:
    """One round. Each step names its input twice at most: what Spark keeps of a plan in the
    session's memory grows with the product of these."""
    return _undirected(_small_star(_large_star(e).distinct()))


def component_labels(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``id, component_id`` of every id that undirected ``edges(src, dst)`` link with another.

    The component id is the smallest id in the component. Alternating large-star and
    small-star rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    rewrite the edges, without changing connectivity, until every component is a star around
    its smallest id; that takes O(log^2 n) rounds. Each round is joins with per-node minimums
    (no neighbour lists are collected), checkpointed to cut lineage.
    """
    e = _checkpoint(_undirected(edges))
    for done in range(max_rounds + 1):
        nodes = e.groupBy("src").agg(F.min("dst").alias("least"), F.count("*").alias("degree"))
        # In a star around its smallest id, all other nodes have one edge.
        if not nodes.where("least < src and degree > 1").agg(F.count("*")).first()[0]:
            return nodes.select(F.col("src").alias("id"), F.least("least", "src").alias("component_id"))
        if done < max_rounds:
            e = _checkpoint(_both_stars(e))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``id, component_id, size`` for ``vertices(id)`` and undirected ``edges(src, dst)``.
    The component id is the smallest vertex id in the component."""
    centre = component_labels(edges, max_rounds)
    labels = vertices.select("id").distinct().join(centre, "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component_id").select("id", "component_id", "size")
