"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed hashes some words of a short window and ignores the others, so a hit survives
substituted words at the ignored places. The masks are chosen so that wherever the allowed
number of words is substituted, at least one seed is left whole. Seeds of the
benchmark and of the documents are joined, and each hit is verified by comparing the words
of the item with those of the document around it.

Only the benchmark is broadcast, in blocks of bounded size; documents never move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.sources.tables import read_table

# Masks for items of at least so many words. 1: the word counts, 0: it is ignored.
MASKS = {
    10: ("11101011", "10011111", "111011001", "1101000111", "10111101"),
    6: ("1111", "11011"),
    5: ("111", "1101"),
    4: ("1111",),
    3: ("111",),
    2: ("11",),
    1: ("1",),
}
WINDOW = 20  # words of an item that must be in a document, or all words of a shorter item
SAME = 0.8  # share of these words that must be equal
BLOCK_WORDS = 500_000  # words of benchmark items per broadcast


def _words(text: Column) -> Column:
    """Hashes of the words: runs of letters and digits, in lower case."""
    clean = F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))
    return F.transform(F.split(clean, " "), lambda w: F.xxhash64(w))


def _seed(words: Column, at: Column, mask: str) -> Column:
    """The hash of the words at ``at`` (from 0) and after it that count for ``mask``."""
    return F.xxhash64(F.lit(mask), *[F.get(words, at + k) for k, bit in enumerate(mask) if bit == "1"])


def _windows(table: DataFrame, shortest: int) -> DataFrame:
    """A row for each window of ``shortest`` words in ``words``; ``at`` is its first word."""
    # Not a filter: that would move to the scan and hash all words a second time.
    places = F.when(F.size("words") >= shortest, F.sequence(F.lit(0), F.size("words") - shortest))
    return table.select("*", F.explode(places).alias("at"))


def _hits(docs: DataFrame, items: DataFrame, levels: list[int]) -> DataFrame:
    """Hits of ``items`` (few enough to broadcast) in ``docs``, maybe repeated, with the most
    equal words of any window around them. ``levels`` are the keys of MASKS that items have."""
    words, at = F.col("words"), F.col("at")
    masks = sorted({m for level in levels for m in MASKS[level]})
    shortest = min(map(len, masks))
    # Seeds of an item lie in it as a whole; those cut off by the end of a document match none.
    own = [F.when(F.col("level").isin([n for n in levels if m in MASKS[n]]) & (at + len(m) <= F.size(words)), _seed(words, at, m)) for m in masks]
    seeds = _windows(items, shortest).select("item_id", at.alias("item_at"), F.explode(F.array(*own)).alias("seed")).where("seed is not null")
    found = _windows(docs, shortest).select("*", F.explode(F.array(*[_seed(words, at, m) for m in masks])).alias("seed")).join(F.broadcast(seeds), "seed")
    found = found.join(F.broadcast(items.select("item_id", F.col("words").alias("item"))), "item_id")
    # Only the words that a window around the seed can reach go on, so long texts stay cheap.
    start = F.col("at") - F.col("item_at")
    low = F.greatest(F.col("item_at") + shortest - WINDOW, F.lit(0))
    length = F.least(F.col("item_at") + WINDOW, F.size("item")) - low
    shift = F.greatest(start + low, F.lit(0))
    found = found.select(
        "id", "item_id", start.alias("start"), F.least(F.size("item"), F.lit(WINDOW)).alias("n_compared"),
        F.slice("item", low + 1, length).alias("item"), F.slice("words", shift + 1, length).alias("words"), (start + low - shift).alias("before"),
    )
    inside = lambda k: F.when(F.col("before") + k >= 0, F.get("words", F.col("before") + k))
    equal = F.transform("item", lambda word, k: F.coalesce(word == inside(k), F.lit(False)).cast("int"))
    # Running sums give the equal words of every window of the item at once.
    sums = F.aggregate(equal, F.array(F.lit(0)), lambda out, x: F.concat(out, F.array(F.element_at(out, -1) + x)))
    found = found.select("id", "item_id", "start", "n_compared", sums.alias("sums"))
    begins = F.sequence(F.lit(0), F.size("sums") - 1 - F.col("n_compared"))
    same = F.array_max(F.transform(begins, lambda k: F.get("sums", k + F.col("n_compared")) - F.get("sums", k)))
    return found.select("id", "item_id", "start", "n_compared", same.alias("n_same"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Contaminated documents: ``id_col, item_id, start, n_compared, n_same``, one row for each
    document and benchmark item (``item_id, text``) that it holds.

    An item counts as held if ``n_same`` (at least SAME) of ``n_compared`` successive words of
    it stand in the document at the same distances; ``start`` is the word of the document
    where the item begins, or would begin (then it may be negative). Case, punctuation and
    white space don't matter. Null texts and texts without words match nothing. Items of
    fewer than five words must be held exactly. Rows with the same id count as one document.
    """
    items = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select("item_id", _words(F.col("text")).alias("words"))
    level = F.coalesce(*[F.when(F.size("words") >= n, F.lit(n)) for n in MASKS])
    items = items.withColumn("level", level)
    sizes = {r["level"]: r["size"] for r in items.groupBy("level").agg(F.sum(F.size("words")).alias("size")).collect()}
    levels, blocks = sorted(sizes) or [max(MASKS)], sum(sizes.values()) // BLOCK_WORDS + 1
    texts = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    found = [_hits(texts, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), levels) for b in range(blocks)]
    best = F.max(F.struct("n_same", -F.col("start"), "n_compared")).alias("best")
    overlaps = reduce(DataFrame.unionByName, found).groupBy("id", "item_id").agg(best)
    overlaps = overlaps.where(F.col("best.n_same") >= SAME * F.col("best.n_compared"))
    return overlaps.select(F.col("id").alias(id_col), "item_id", (-F.col("best.col2")).alias("start"), "best.n_compared", "best.n_same")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
