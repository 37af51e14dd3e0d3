"""Ranked search of a whole corpus by the words of many items, without an index.

To a set of search items a document is no more than how often it holds each of their words,
and a number for its length. Most short, copied or templated documents agree in both, so equal
ones are one class: it is scored once, and its members follow in the ranking by ascending id.
Hashes only deal the documents out; a class is confirmed by comparing counts and length.

Scores are whole numbers. A term weighs more the fewer documents hold it, and counts less the
more often it repeats and the longer the document is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.llm.words import pieces, split_words, word_hashes
from metalstream.session import work_root
from metalstream.sources.tables import read_table

BEST = 20
BLOCK_TERMS = 1 << 19  # terms of items that are searched at once, so that tasks can hold them
_BLOCK_CELLS = 1 << 22  # scores held at once
_EXACT = 1 << 53  # whole numbers below this are exact as doubles

# All ASCII but digits and letters stands between terms.
BETWEEN = np.arange(256) < 128
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where those of each text begin."""
    words = split_words(texts, BETWEEN)
    return word_hashes(words, lower=True), words.first


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, first = _terms(batch["text"])
        item = batch["item"].take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(first))))
        yield pa.record_batch([item, pa.array(found.view(np.int64))], ["item", "term"])


def _bags(vocabulary: np.ndarray):
    """``id, n_terms, terms, times`` of each text: its terms in ``vocabulary``, by place there, and
    how often each occurs, as packed numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                found, first = _terms(piece["text"])
                place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                known = vocabulary[place] == found
                text = np.repeat(np.arange(piece.num_rows), np.diff(first))[known]
                cells, times = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                text, place = np.divmod(cells, len(vocabulary))
                cuts = (4 * np.searchsorted(text, np.arange(piece.num_rows + 1))).astype(np.int32)
                packed = [pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer(cuts), pa.py_buffer(x.astype("<i4"))]) for x in (place, times)]
                yield pa.record_batch([piece["id"], pa.array(np.diff(first)), *packed], ["id", "n_terms", "terms", "times"])

    return run


def _holders(size: int):
    """``term, holders``: how many bags hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            flat = np.frombuffer(b"".join(batch["terms"].to_pylist()), "<i4")
            total += np.bincount(flat, minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "holders"])

    return run


def _scores(items: np.ndarray, matrix: np.ndarray, weights: np.ndarray, best: int):
    """``item, id, score`` of the ``best`` classes of this task for each item; ties go to the
    smaller id. ``matrix`` has a row per term and a column per item."""
    exact = int(matrix.sum(axis=0).max(initial=0)) * int(weights.max(initial=0)) * 1_000_000 < _EXACT
    table = matrix.astype(np.float64 if exact else np.int64)
    rows = max(_BLOCK_CELLS // max(matrix.shape), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, top = np.empty((0, len(items)), np.int64), np.empty((0, len(items)), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                places, times = (part[c].to_pylist() for c in ("terms", "times"))
                row = np.repeat(np.arange(part.num_rows), [len(x) // 4 for x in places])
                place, tf = (np.frombuffer(b"".join(x), "<i4").astype(np.int64) for x in (places, times))
                value = weights[place] * ((1_000_000_000 * tf) // (1000 * tf + 12 * part["m"].to_numpy()[row]))
                bag = np.zeros((part.num_rows, len(weights)), table.dtype)
                bag[row, place] = value
                own = (bag @ table).astype(np.int64)
                ids = np.concatenate([ids, np.broadcast_to(part["id"].to_numpy()[:, None], own.shape)])
                top = np.concatenate([top, own])
                order = np.lexsort((ids, -top), axis=0)[:best]
                ids, top = np.take_along_axis(ids, order, 0), np.take_along_axis(top, order, 0)
        item = np.broadcast_to(items, top.shape)
        found = top > 0
        yield pa.record_batch([pa.array(x[found]) for x in (item, ids, top)], ["item", "id", "score"])

    return run


def _blocks(terms: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``item, term, times`` of some items after another, about ``BLOCK_TERMS`` rows at a time."""
    sizes = terms.groupBy("item").count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    blocks = total // BLOCK_TERMS + 1
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
    for b in range(blocks):
        own = dealt.where(F.col("block") == b).toArrow()
        if own.num_rows:
            yield own["item"].to_numpy(), own["term"].to_numpy().view(np.uint64), own["times"].to_numpy()


def rank_documents(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   item_text_col: str = "text", item_col: str = "item_id", best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item: ``item_col``, ``rank`` (from 1), ``id_col``, ``score``.

    Terms are runs of letters and digits, with A-Z as a-z; every character beyond ASCII belongs
    to a term. A document's score adds up over all terms of the item, repeats included; documents
    that score 0 are left out, and equal scores rank by ascending id. Null and empty texts have no
    terms. Ids are whole numbers. Rows of items with the same id are one item. Rows of documents with the same id are
    ranked each; rows without an id, of either, take no part, but such documents are counted.
    """
    spark = docs.sparkSession
    work_root(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    terms = asked.mapInArrow(_item_terms, "item long, term long").groupBy("item", "term").agg(F.count("*").alias("times")).checkpoint()
    ranked = None
    for item, term, times in _blocks(terms):
        vocabulary, place = np.unique(term, return_inverse=True)
        bags = texts.mapInArrow(_bags(vocabulary), "id long, n_terms long, terms binary, times binary").checkpoint()
        found = _ranked_block(bags, item, place, times, len(vocabulary), best).checkpoint()
        ranked = found if ranked is None else ranked.unionByName(found)
    if ranked is None:
        ranked = spark.createDataFrame([], "item long, rank int, id long, score long")
    kind = {c: f.dataType for f in (*docs.select(id_col).schema, *items.select(item_col).schema) for c in (f.name,)}
    return ranked.select(F.col("item").cast(kind[item_col]).alias(item_col), "rank", F.col("id").cast(kind[id_col]).alias(id_col), "score")


def _ranked_block(bags: DataFrame, item: np.ndarray, place: np.ndarray, times: np.ndarray, size: int, best: int) -> DataFrame:
    n_docs, length = bags.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = bags.mapInArrow(_holders(size), "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    weights = np.zeros(size, np.int64)
    for t, df in zip(held["term"].to_pylist(), held["holders"].to_pylist()):
        weights[t] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    # The length counts for a quarter, as a share of the mean.
    m = F.expr(f"75 + ((25 * n_terms * {n_docs}L) div {max(length, 1)}L)").alias("m")
    matched = bags.where("id is not null and length(terms) > 0").select("id", m, "terms", "times")
    # Of a class no more than ``best`` members can be needed, those with the smallest ids.
    same = ["hash", "m", "terms", "times"]
    by_id = Window.partitionBy(*same).orderBy("id")
    members = matched.withColumn("hash", F.xxhash64("m", "terms", "times")).withColumn("number", F.row_number().over(by_id))
    members = members.where(F.col("number") <= best).withColumn("class", F.min("id").over(Window.partitionBy(*same))).checkpoint()
    classes = members.where("number = 1").select("id", "m", "terms", "times")

    top = None
    names, column = np.unique(item, return_inverse=True)
    # Items are scored in groups whose table of terms fits a task.
    group = max(_BLOCK_CELLS * 4 // size, 1)
    for at in range(0, len(names), group):
        own = (column >= at) & (column < at + group)
        used, row = np.unique(place[own], return_inverse=True)
        matrix = np.zeros((size, min(group, len(names) - at)), np.int64)
        matrix[used[row], column[own] - at] = times[own]
        part = classes.mapInArrow(_scores(names[at : at + group], matrix, weights, best), "item long, id long, score long")
        top = part if top is None else top.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    top = top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    found = top.select("item", "score", F.col("id").alias("class")).join(members.select("class", "id"), "class")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item", "rank", "id", "score")


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item, as a lead to where it comes from."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
