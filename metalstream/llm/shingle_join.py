"""Documents linked by the Jaccard similarity of their shingles, found by an exact prefix join.

All shingles have one global order, rare ones first. Two similar documents share so many
shingles that some of them stand near the front of both, so only these prefixes are joined.
A prefix that is longer by some shingles must share as many more with that of each partner.
Each document picks the length for which the lists it reads, and the partners that are left
to be compared in full, cost least by the counts of its shingles (adaptive multi-match
prefixes). The counts only choose order and length; no link depends on them.

In a crowd of edited copies most prefixes meet. Each of its members is therefore compared
first with the one that has the fewest rare shingles, usually the original, and the join then
leaves out pairs that are already linked through others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.llm.words import mix, pieces, shingle_sets
from metalstream.operators.graphs import component_labels
from metalstream.session import run_folder, work_root
from metalstream.sources.tables import read_table

SHINGLE = 4
PERCENT = 85
MOST_MATCHES = 4  # shared prefix shingles that a document may require of a partner
FULL_COST = 16  # of comparing two full sets, as a multiple of reading one entry of a list
FREQUENT = 16  # holders from which on a shingle has its count held, and may mark a crowd
MOST_FREQUENT = 1 << 20  # frequent shingles whose counts every task holds
BINS = 256  # shingles of a set are counted in so many bins, to tell early that two sets differ
_BUCKET = 1 << 23  # shingles counted at once by one task

Counts = tuple[np.ndarray, np.ndarray]  # upper halves of shingles, ascending, and their counts


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, shingles and where those of each id begin, from ``id, text`` or ``id, shingles``."""
    if "shingles" in batch.schema.names:
        lists = batch["shingles"]
        yield batch["id"], lists.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(lists.value_lengths())]).astype(np.int64)
        return
    for piece in pieces(batch, "text"):
        yield piece["id"], *shingle_sets(piece["text"], length)


def _summed(length: int):
    """``id, n_shingles, set_a, set_b`` from ``id, text``: the size of the set and two sums over it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                values, first = shingle_sets(piece["text"], length)
                totals = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])[first] for x in (values, mix(values))]
                columns = [piece["id"], pa.array(np.diff(first)), *[pa.array(np.diff(x).view(np.int64)) for x in totals]]
                yield pa.record_batch(columns, ["id", "n_shingles", "set_a", "set_b"])

    return run


def full_sets(texts: DataFrame, length: int) -> DataFrame:
    """``id, shingles`` from ``id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                values, first = shingle_sets(piece["text"], length)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.record_batch([piece["id"], lists], ["id", "shingles"])

    return texts.mapInArrow(run, "id long, shingles array<long>")


def frequent_shingles(texts: DataFrame, length: int, total: int) -> Counts:
    """How many texts (or sets) hold each of the most frequent of their ``total`` shingles, at most
    ``MOST_FREQUENT``. Shingles travel as the upper halves of their hashes, sorted and many to a row."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, total // _BUCKET + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = [values >> np.uint64(32) for _, values, _ in _sets(batch, length)]
            halves = np.sort(np.concatenate([np.empty(0, np.uint64), *halves])).astype("<u4")
            cuts = np.searchsorted(halves, (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(buckets))
            # Bytes of equal weight side by side compress best.
            rows = [(b, halves[cuts[b] : cuts[b + 1]].view(np.uint8).reshape(-1, 4).T.tobytes()) for b in np.flatnonzero(np.diff(cuts))]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "halves"])

    def count(table: pa.Table) -> pa.Table:
        rows = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view("<u4").ravel() for x in table["halves"].to_pylist()]
        found, counts = np.unique(np.concatenate(rows), return_counts=True)
        often = counts >= FREQUENT
        return pa.table({"half": found[often].astype(np.int64), "n": counts[often]})

    counted = texts.mapInArrow(pack, "bucket long, halves binary").groupBy("bucket").applyInArrow(count, "half long, n long")
    held = counted.orderBy(F.desc("n"), "half").limit(MOST_FREQUENT).toArrow()
    order = np.argsort(held["half"].to_numpy())
    return held["half"].to_numpy()[order].astype(np.uint64), held["n"].to_numpy()[order]


def prefix_length(size: np.ndarray | int, percent: int):
    """Shingles at the front of a set of ``size``, one of which any similar set shares."""
    return size + (-percent * size) // 100 + 1


def _prefix(shingles: np.ndarray, counts: Counts, percent: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many shared shingles one set requires, its prefix for that, and the counts there (0: not frequent)."""
    size = len(shingles)
    held = np.zeros(size, np.int64)
    if len(counts[0]):
        half = shingles >> np.uint64(32)
        at = np.minimum(np.searchsorted(counts[0], half), len(counts[0]) - 1)
        held = np.where(counts[0][at] == half, counts[1][at], 0)
    # Counts in steps of two, so that equally rare shingles keep a random order.
    order = np.lexsort((shingles, np.frexp(held.astype(np.float64))[1]))
    least = prefix_length(size, percent)
    matches = np.arange(1, min(MOST_MATCHES, size - least + 1) + 1)
    read = np.cumsum(held[order])[least + matches - 2]
    required = int(matches[np.argmin(read * (1 + FULL_COST / matches))])
    order = order[: least + required - 1]
    return required, shingles[order], held[order]


def _prefixes(length: int, percent: int, counts: Counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values, first in _sets(batch, length):
                full = np.flatnonzero(np.diff(first))
                found = [_prefix(values[first[i] : first[i + 1]], counts, percent) for i in full]
                ends = np.concatenate([[0], np.cumsum([len(x) for _, x, _ in found])])
                flat, held = (np.concatenate([np.empty(0, np.int64), *[x[i].view(np.int64) for x in found]]) for i in (1, 2))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (flat, held)]
                required = pa.array([x[0] for x in found], pa.int32())
                text = np.repeat(np.arange(len(ids)), np.diff(first))
                bins = np.bincount(text * BINS + (values >> np.uint64(40)).astype(np.int64) % BINS, minlength=len(ids) * BINS).reshape(-1, BINS)[full]
                bins = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * BINS, pa.int32()), pa.array(bins.ravel(), pa.int32()))
                yield pa.record_batch([ids.take(pa.array(full)), required, *lists, bins], ["id", "required", "prefix", "held", "bins"])

    return run


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` as a written table, which takes less room than a checkpoint."""
    path = run_folder(rows.sparkSession, "shingle_join")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def confirmed(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough. Sets are made of ``texts`` where they
    are needed, and only that of ``a`` is sent to that of ``b``."""
    side = lambda c: full_sets(texts.join(pairs.select(F.col(c).alias("id")).distinct(), "id"), length).toDF(c, f"set_{c}")
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * union).select("a", "b").distinct()


def _with_equal_bins(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose counts by bin leave room for enough common shingles."""
    side = lambda c: prefixes.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bins").alias(f"bins_{c}"))
    most = F.aggregate(F.zip_with("bins_a", "bins_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def labels_of(links: DataFrame) -> DataFrame:
    """``id, part``: the smallest id that the links ``a, b`` lead to, for every id in them."""
    return component_labels(links.toDF("src", "dst")).withColumnRenamed("component_id", "part").checkpoint()


def _can_be_similar(x: Callable[[str], Column], y: Callable[[str], Column], percent: int) -> Column:
    """Whether two sets may be similar by their sizes and the places of a prefix shingle in both."""
    a, b = x("n_shingles"), y("n_shingles")
    # Of what they share, the places up to this one hold no more than the shingles that others have
    # too (or than is required of the prefixes), and what stands behind it in both must hold the rest.
    so_far = F.least(x("required"), y("required"), x("number"), y("number"))
    rest = F.least(a - x("place"), b - y("place")) - 1
    enough = (100 + percent) * (so_far + rest) >= percent * (a + b)
    return enough & (100 * F.least(a, b) >= percent * F.greatest(a, b))


def _meeting(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different parts that share as many prefix shingles as both require."""
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    apart = (x("id") < y("id")) & (x("part") != y("part"))
    met = lists.alias("x").join(lists.alias("y"), (x("shingle") == y("shingle")) & apart & _can_be_similar(x, y, percent))
    required = F.first(F.least(x("required"), y("required")))
    met = met.groupBy(x("id").alias("a"), y("id").alias("b")).agg(F.count("*").alias("shared"), required.alias("required"))
    return met.where("shared >= required").select("a", "b")


def prefix_lists(texts: DataFrame, classes: DataFrame, length: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The prefixes of all ``classes`` (``id, n_shingles``), and a row for each of their shingles that
    another class has in its prefix too. ``texts`` are ``id, text``, or ``id, shingles``."""
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    counts = frequent_shingles(texts, length, total)
    schema = "id long, required int, prefix array<long>, held array<long>, bins array<int>"
    prefixes = saved(texts.mapInArrow(_prefixes(length, percent, counts), schema).join(classes, "id"))
    entry = F.posexplode(F.arrays_zip("prefix", "held")).alias("place", "entry")
    entries = prefixes.select("id", "n_shingles", "required", entry).select("id", "n_shingles", "required", "place", "entry.*")
    # Most shingles are in one document only. Those that are not frequent have few holders to count.
    holders = F.count("*").over(Window.partitionBy("prefix"))
    rare = entries.where("held = 0").withColumn("holders", holders).where("holders > 1").drop("holders")
    number = F.row_number().over(Window.partitionBy("id").orderBy("place"))
    return prefixes, saved(rare.unionByName(entries.where("held > 0")).withColumnRenamed("prefix", "shingle").withColumn("number", number))


def meeting_pairs(prefixes: DataFrame, lists: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that may be similar and are not in one part already (``id, part``; default: the id)."""
    lists = lists.join(parts, "id", "left").select("id", "n_shingles", "required", "place", "number", "shingle", F.coalesce("part", "id").alias("part"))
    return saved(_with_equal_bins(_meeting(lists, percent), prefixes, percent))


def similar_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """For every row of ``docs``: ``id_col``, ``n_shingles`` and ``component_id``.

    Documents are linked if they share at least ``percent`` of all their distinct shingles of
    ``length`` words; ``component_id`` is the smallest id that links lead to. Words compare with
    A-Z as a-z. A text of fewer words is one shingle; one that is null or blank has none and is
    linked with nothing. Rows with the same id count as one document. A row without an id has no
    component.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sizes = texts.mapInArrow(_summed(length), "id long, n_shingles long, set_a long, set_b long").checkpoint()
    # Equal sets are one class, which its smallest id stands for.
    same = ["n_shingles", "set_a", "set_b"]
    searched = sizes.where("id is not null and n_shingles > 0")
    classes = searched.groupBy(*same).agg(F.min("id").alias("id")).checkpoint()

    prefixes, lists = prefix_lists(texts.where("id is not null"), classes.select("id", "n_shingles"), length, percent)
    frequent = lists.where("held > 0")
    centre = F.min(F.struct("place", "id", "n_shingles", "required", "number")).alias("centre")
    crowd = frequent.join(frequent.groupBy("shingle").agg(centre), "shingle").where(F.col("id") != F.col("centre.id"))
    crowd = crowd.where(_can_be_similar(F.col, lambda c: F.col(f"centre.{c}"), percent)).withColumnRenamed("held", "holders")
    first = crowd.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("holders", "centre")).alias("best")).select("a", F.col("best.centre.id").alias("b"))
    near = labels_of(confirmed(saved(first), texts, length, percent))
    pairs = meeting_pairs(prefixes, lists, near, percent)
    links = confirmed(pairs, texts, length, percent)
    for end in ("a", "b"):
        links = links.join(near.toDF(end, f"of_{end}"), end, "left")
    whole = labels_of(links.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    found = classes.join(near, "id", "left").select(*same, F.coalesce("part", "id").alias("part"))
    found = found.join(whole.toDF("part", "whole"), "part", "left").select(*same, F.coalesce("whole", "part").alias("component_id"))

    alone = sizes.where("id is null or n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    linked = searched.join(found, same).select("id", "n_shingles", "component_id")
    return linked.unionByName(alone).withColumnRenamed("id", id_col)


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Size of the shingle set and component of every document."""
    return similar_documents(read_table(spark, root, "documents"))
