"""A Merkle tree over a dataset: one digest vouches for all rows, a short proof for each.

Every source has a tree of its own over its rows in order of their id, and the roots of all
sources, in order of the source, have one more tree, whose root stands for the dataset. Up to
``RUN`` neighbours hash to one node above them.

A tree is cut into blocks of ``BLOCK`` neighbouring leaves, each hashed by one task; their roots
are the leaves of the next tree above, which is cut the same way. So a source of any size
spreads over many tasks. Inside a block the nodes lie in van Emde Boas order: the upper half
of the levels first, then each subtree below it, and all of these again in the same order.
A path from a leaf to the root so crosses few neighbourhoods of memory, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from metalstream.session import work_root
from metalstream.sources.tables import read_table

RUN = 16
LEVELS = 3  # of hashing within a block
BLOCK = RUN**LEVELS

_STEPS = "array<struct<place: int, others: string>>"
_STEPS_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_size(levels: int) -> int:
    """Nodes of a full tree of so many levels."""
    return (RUN**levels - 1) // (RUN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of the level ``depth`` (0 is the root) lie in a tree of ``levels``."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    lower, below = levels - upper, RUN ** (depth - upper)
    return tree_size(upper) + index // below * tree_size(lower) + address(lower, depth - upper, index % below)


class Block:
    """The tree over up to ``BLOCK`` neighbouring leaves.

    With ``whole``, they are all leaves of their tree and hashing ends at a single node;
    otherwise it always takes ``LEVELS`` steps, as in the other blocks of the tree."""

    def __init__(self, leaves: list[str], whole: bool):
        sizes = [len(leaves)]
        while sizes[-1] > 1 if whole else len(sizes) <= LEVELS:
            sizes.append(-(-sizes[-1] // RUN))
        self.levels, self.sizes = len(sizes), sizes
        self.places = [address(self.levels, self.levels - 1 - height, np.arange(n)).tolist() for height, n in enumerate(sizes)]
        self.nodes = [""] * tree_size(self.levels)
        for place, leaf in zip(self.places[0], leaves):
            self.nodes[place] = leaf
        for height in range(1, self.levels):
            for i, place in enumerate(self.places[height]):
                self.nodes[place] = digest("".join(self.run(height - 1, i)))

    def run(self, height: int, number: int) -> list[str]:
        """The digests of run ``number`` of the nodes at ``height`` (0: leaves)."""
        return [self.nodes[p] for p in self.places[height][number * RUN : (number + 1) * RUN]]

    @property
    def root(self) -> str:
        return self.nodes[0]

    def steps(self, leaf: int) -> list[tuple[int, str]]:
        """For each level from a leaf up: its node's place in the run, and the run's other digests."""
        out = []
        for height in range(self.levels - 1):
            number, place = divmod(leaf // RUN**height, RUN)
            run = self.run(height, number)
            out.append((place, "".join(run[:place] + run[place + 1 :])))
        return out


def fold(leaf: str, steps: list[tuple[int, str]]) -> str:
    """The root that a leaf leads to by its ``steps``."""
    for place, others in steps:
        leaf = digest(others[: 64 * place] + leaf + others[64 * place :])
    return leaf


def _block(table: pa.Table) -> tuple[pa.Table, Block]:
    table = table.sort_by("position")
    return table, Block(table["digest"].to_pylist(), table["size"][0].as_py() <= BLOCK)


def _root(table: pa.Table) -> pa.Table:
    first = table.slice(0, 1)
    size = -(-first["size"][0].as_py() // BLOCK)
    columns = [first["tree"], first["block"], pa.array([size]), pa.array([_block(table)[1].root])]
    return pa.table(dict(zip(["tree", "position", "size", "digest"], columns)))


def _extended(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes with all steps to the root of their tree."""
    if not nodes.num_rows:
        return pa.table({"tree": pa.array([], pa.string()), "position": pa.array([], pa.int64()), "steps": pa.array([], _STEPS_TYPE), "root": pa.array([], pa.string())})
    nodes, block = _block(nodes)
    later = [(s["place"], s["others"]) for s in above["steps"][0].as_py()] if above.num_rows else []
    root = above["root"][0].as_py() if above.num_rows else block.root
    steps = [[dict(place=p, others=o) for p, o in block.steps(i) + later] for i in range(nodes.num_rows)]
    return pa.table({"tree": nodes["tree"], "position": nodes["position"], "steps": pa.array(steps, _STEPS_TYPE), "root": [root] * nodes.num_rows})


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {BLOCK}"))


def _roots(nodes: DataFrame) -> DataFrame:
    """The root of each block, as a node ``tree, position, size, digest`` of the tree above."""
    rows = _in_blocks(nodes).select("tree", "block", "position", "size", "digest")
    return rows.groupBy("tree", "block").applyInArrow(_root, "tree string, position long, size long, digest string").checkpoint()


def paths(nodes: DataFrame) -> DataFrame:
    """``tree, position, steps, root`` for nodes ``tree, position, size, digest``: positions count
    from 0 in each tree, ``size`` is the number of its nodes, ``root`` its root."""
    above = None
    if nodes.where(F.col("size") > BLOCK).limit(1).count():
        above = paths(_roots(nodes.where(F.col("size") > BLOCK)))
    schema = f"tree string, position long, steps {_STEPS}, root string"
    above = above if above is not None else nodes.sparkSession.createDataFrame([], schema)
    left = _in_blocks(nodes).groupBy("tree", "block")
    return left.cogroup(above.groupBy("tree", "position")).applyInArrow(_extended, schema).checkpoint()


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in each ``tree`` by ``order``, and the ``size`` of the tree.

    Rows are dealt into ranges, so a tree with a large share of them spreads over many tasks."""
    schema = StructType([*rows.schema, StructField("task", IntegerType()), StructField("local", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            local = []
            for name in batch[tree].to_pylist():
                last, seen = name, seen + 1 if name == last else 0
                local.append(seen)
            columns = [*batch.columns, pa.array([task] * len(local), pa.int32()), pa.array(local, pa.int64())]
            yield pa.record_batch(columns, [*batch.schema.names, "task", "local"])

    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).mapInArrow(count, schema).checkpoint()
    counts = ranged.groupBy(tree, "task").agg(F.count("*").alias("n"))  # a row per tree and task
    before = F.sum("n").over(Window.partitionBy(tree).orderBy("task")) - F.col("n")
    counts = counts.select(tree, "task", before.alias("before"), F.sum("n").over(Window.partitionBy(tree)).alias("size"))
    return ranged.join(counts, [tree, "task"]).withColumn("position", F.col("before") + F.col("local")).drop("task", "local", "before")


def leaf_digest(columns: list[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value; null as a dash."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]), 256)


def manifest(docs: DataFrame, found: Column | None = None, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
             id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """For every row of ``docs``: ``id_col``, ``leaf``, ``subroot`` (of its source), ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``.

    ``leaf`` is the digest of ``columns``. ``found`` is the digest of the row as it is found when the
    manifest is checked (default: unchanged); the sibling digests of the row's proof lead from it
    to ``folded_root``, and the row is ``verified`` if that is the root. ``proof_sha256`` is the digest
    of all siblings, from the leaf up. A null source is a source of its own, before all others.
    Rows of a source with equal or no ids are ordered by their leaves (no id first), and equal
    rows are leaves of their own. An empty table has no rows and no root.
    """
    work_root(docs.sparkSession)
    leaf = leaf_digest([F.col(c) for c in columns])
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), tree.alias("tree"), leaf.alias("digest"), (leaf if found is None else found).alias("found"))
    leaves = numbered(rows, "tree", ["id", "digest"]).checkpoint()
    inner = paths(_roots(leaves))

    subroots = inner.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    subroots = numbered(subroots, "tree", ["source"]).checkpoint()
    outer = paths(subroots.select("tree", "position", "size", "digest"))
    outer = subroots.select("source", "position").join(outer.select("position", "steps", "root"), "position")
    outer = outer.select(F.col("source").alias("tree"), F.col("steps").alias("outer"), F.col("root").alias("top"))
    above = inner.join(outer, "tree").select("tree", "position", F.concat("steps", "outer").alias("steps"), F.col("root").alias("subroot"), F.col("top").alias("root"))

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"

    def prove(own: pa.Table, above: pa.Table) -> pa.Table:
        own, block = _block(own)
        subroot, root = above["subroot"][0].as_py(), above["root"][0].as_py()
        later = [(s["place"], s["others"]) for s in above["steps"][0].as_py()]
        proofs, folded = [], []
        for i, leaf in enumerate(own["found"].to_pylist()):
            steps = block.steps(i) + later
            proofs.append(digest("".join(others for _, others in steps)))
            folded.append(fold(leaf, steps))
        n = own.num_rows
        return pa.table([own["id"], own["digest"], pa.array([subroot] * n), pa.array([root] * n), pa.array(proofs), pa.array(folded), pa.array([x == root for x in folded])],
                        names=[id_col, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return _in_blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "position")).applyInArrow(prove, schema)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proofs of all documents, checked against a copy in which every fifth text lost its capitals."""
    docs = read_table(spark, root, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(changed, lower).otherwise(F.col("text"))
    return manifest(docs, leaf_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]))
