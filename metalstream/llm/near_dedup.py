"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are sets of 5-word shingles. Every tree of the forest sorts the distinct sets by
its own MinHash values; neighbours in that order share the longest prefix, so the depth at
which two documents are compared adapts to how crowded their region is, and no region is
expanded into all pairs. In a crowd of edited copies, some may resemble only the original,
which need not be their neighbour; so each document is also compared with the most central
one of each of its regions. Candidates are confirmed on full sets: first each document with
the most central of all, then the pairs that this has not linked already. What regions then
still hold apart meets once more through the rarest shingles of each document, in an exact
join, so nothing that shares a region with its like is missed, and a crowd that is alike but not
enough is not compared pair by pair. Equal sets are collapsed beforehand, so copies cost no
comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.llm.shingle_join import meeting_pairs, prefix_lists, saved
from metalstream.llm.words import mix, pieces, shingle_sets
from metalstream.operators.graphs import component_labels
from metalstream.session import work_root
from metalstream.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
TREES = 16
DEPTH = 6
LEAST_DEPTH = 3  # a pair as similar as PERCENT shares this much of one of TREES orders in 99.98% of cases
NEIGHBOURS = 3

_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64) * np.uint64(77)) | np.uint64(1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, n_shingles, set_a, set_b, signature`` from ``id, text``."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            values, first = shingle_sets(piece["text"], SHINGLE)
            size = np.diff(first)
            full = size > 0
            least = np.zeros((piece.num_rows, len(_FACTORS)), ">u4")
            sums = np.zeros((2, piece.num_rows), np.uint64)
            if full.any():
                for k, factor in enumerate(_FACTORS):
                    least[full, k] = np.minimum.reduceat(values * factor, first[:-1][full]) >> np.uint64(32)
                sums[0][full] = np.add.reduceat(values, first[:-1][full])
                sums[1][full] = np.add.reduceat(mix(values), first[:-1][full])
            columns = [piece["id"], pa.array(size, pa.int64()), *[pa.array(x.view(np.int64)) for x in sums], pa.array([r.tobytes() for r in least])]
            yield pa.record_batch(columns, ["id", "n_shingles", "set_a", "set_b", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            values, first = shingle_sets(piece["text"], SHINGLE)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.record_batch([piece["id"], lists], ["id", "shingles"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows at most ``NEIGHBOURS`` apart whose keys share ``LEAST_DEPTH`` values. A row
    that may share them with any other is also paired with itself."""
    ids, sizes, keys = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, DEPTH + 1), np.uint32)
    for batch in batches:
        own = np.array([np.frombuffer(k, np.uint32) for k in batch["key"].to_pylist()], np.uint32).reshape(-1, DEPTH)
        own = np.column_stack([batch["tree"].to_numpy(), own]).astype(np.uint32)
        done = len(ids)
        ids, sizes = np.append(ids, batch["id"].to_numpy()), np.append(sizes, batch["n_shingles"].to_numpy())
        keys = np.concatenate([keys, own])
        same = (keys[1:, : LEAST_DEPTH + 1] == keys[:-1, : LEAST_DEPTH + 1]).all(axis=1)
        crowded = np.zeros(len(ids), bool)
        crowded[1:] |= same
        crowded[:-1] |= same
        if not done:
            crowded[:1] = True  # its region may begin in the range before
        yield pa.record_batch([pa.array(ids[crowded])] * 2, ["a", "b"])
        for step in range(1, NEIGHBOURS + 1):
            b = np.arange(max(done, step), len(ids))
            a = b - step
            near = (keys[a, : LEAST_DEPTH + 1] == keys[b, : LEAST_DEPTH + 1]).all(axis=1) & (ids[a] != ids[b])
            near &= 100 * np.minimum(sizes[a], sizes[b]) >= PERCENT * np.maximum(sizes[a], sizes[b])
            a, b = ids[a[near]], ids[b[near]]
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        ids, sizes, keys = (x[-NEIGHBOURS:] for x in (ids, sizes, keys))
    yield pa.record_batch([pa.array(ids[-1:])] * 2, ["a", "b"])  # its region may go on in the next range


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= PERCENT * union).select("a", "b")


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if they share at least ``PERCENT`` of all their distinct shingles;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that document.
    Words compare with A-Z as a-z. A text of fewer than five words is one shingle; one that
    is null or blank has none and is linked with nothing. Rows with the same id count as one
    document. A row without an id is kept, with a null component.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_signed, "id long, n_shingles long, set_a long, set_b long, signature binary").checkpoint()
    # Blank texts and rows without an id take no part in the search.
    sets_of = ["n_shingles", "set_a", "set_b"]
    searched = signed.where("id is not null and n_shingles > 0")
    classes = searched.groupBy(*sets_of).agg(F.min(F.struct("id", "signature")).alias("one"))
    classes = classes.select(*sets_of, "one.*").checkpoint()

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    key = F.substring("signature", F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * DEPTH))
    forest = classes.select("id", "n_shingles", "signature", tree).select("id", "n_shingles", "tree", key.alias("key"))
    order = ["tree", "key", "id"]
    near = forest.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a long, b long")
    near = near.distinct().checkpoint()
    pairs, near_ids = near.where("a <> b"), near.where("a = b").select(F.col("a").alias("id"))
    compared = texts.join(near_ids, "id").mapInArrow(_sets, "id long, shingles array<long>").checkpoint()

    # An original shares whole keys with many of its copies, and in more trees than they do.
    region = F.substring("key", 1, 4 * LEAST_DEPTH).alias("region")
    crowd = forest.join(near_ids, "id").select("id", "n_shingles", "tree", "key", region)
    centre = crowd.join(crowd.groupBy("tree", "key").count(), ["tree", "key"]).groupBy("id").agg(F.sum("count").alias("shared"))
    crowd = saved(crowd.join(centre, "id").drop("key"))
    hubs = crowd.groupBy("tree", "region").agg(F.max(F.struct("shared", "id")).alias("hub"))
    at_hub = crowd.join(hubs, ["tree", "region"]).select("id", "hub").distinct().checkpoint()

    best = at_hub.groupBy("id").agg(F.max("hub").alias("hub")).where("id <> hub.id")
    first = _confirmed(best.select(F.col("id").alias("a"), F.col("hub.id").alias("b")), compared).checkpoint()
    # Two documents that are linked with the same third need no comparison.
    pairs = pairs.unionByName(at_hub.where("id <> hub.id").select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")))
    pairs = pairs.distinct().checkpoint()
    left = pairs.join(first.toDF("a", "of_a"), "a", "left").join(first.toDF("b", "of_b"), "b", "left")
    left = left.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    links = first.unionByName(_confirmed(left, compared))
    labels = _labels(links)
    apart = _apart(crowd, labels).checkpoint()
    prefixes, lists = prefix_lists(compared.join(apart.select("id"), "id"), apart.select("id", "n_shingles"), SHINGLE, PERCENT)
    joined = _confirmed(meeting_pairs(prefixes, lists, apart.select("id", "part"), PERCENT), compared)
    for end in ("a", "b"):
        joined = joined.join(labels.toDF(end, f"of_{end}"), end, "left")
    joined = _labels(joined.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    found = classes.join(labels, "id", "left").select(*sets_of, F.coalesce("component_id", "id").alias("part"))
    found = found.join(joined.toDF("part", "whole"), "part", "left").select(*sets_of, F.coalesce("whole", "part").alias("found"))

    alone = signed.where("id is null or n_shingles = 0").select("id", "n_shingles", F.col("id").alias("found"))
    linked = searched.join(found, sets_of).select("id", "n_shingles", "found")
    kept = F.coalesce(F.col("id") == F.col("found"), F.lit(True))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_shingles", F.col("found").alias("component_id"), kept.alias("kept"))


def _apart(crowd: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, n_shingles, part`` of all documents in regions of ``crowd`` that hold several components."""
    region = ["tree", "region"]
    members = crowd.join(labels, "id", "left").select("id", "n_shingles", *region, F.coalesce("component_id", "id").alias("part"))
    mixed = members.groupBy(*region).agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    return members.join(mixed, region, "left_semi").select("id", "n_shingles", "part").distinct()


def _labels(links: DataFrame) -> DataFrame:
    """``id, component_id`` of all documents in ``links``."""
    return component_labels(links.toDF("src", "dst")).checkpoint()


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, and which document of each to keep."""
    return near_duplicates(read_table(spark, root, "documents"))
