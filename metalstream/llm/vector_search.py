"""Nearest vectors by cosine, with randomly rotated one-bit codes.

A vector is rotated at random and only the signs are kept, packed into bits, with one
scalar: how well the signs point in the vector's direction. Signs and scalar estimate the
cosine with any query, with a known error bound, so a block of vectors is scanned by its
codes and only vectors that may still be among the nearest are compared exactly.

Vectors and queries are packed into blocks of bounded size, and each block of queries meets
each block of vectors; only the nearest of each meeting leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.sources.tables import read_table

NEAREST = 5
BOUND = 3.0  # standard deviations of the estimate that count as possible
VECTOR_BLOCK = 4096
QUERY_BLOCK = 1024
_PACKED = "ids binary, vectors binary"


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for each size."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and the cosine of each with its signs."""
    turned = units @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(codes: np.ndarray, fits: np.ndarray, queries: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of vectors (rows) with unit queries (columns), and the standard
    deviation of each vector's estimates."""
    size = len(turn)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    found = signs @ (queries @ turn).T.astype(np.float32) / (np.sqrt(size) * fits)[:, None]
    return found, np.sqrt(np.maximum(1 - fits**2, 0) / fits**2 / max(size - 1, 1))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _pack(rows: DataFrame, most: int) -> DataFrame:
    """``id, vector`` packed into rows of at most ``most`` vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                data = part["id"].to_numpy().tobytes(), part["vector"].flatten().to_numpy().tobytes()
                yield pa.record_batch([pa.array([x]) for x in data], ["ids", "vectors"])

    return rows.mapInArrow(run, _PACKED)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its ``k`` nearest of ``vectors``.

    ``score`` is the cosine in double precision; equal scores go to the smaller id. Rows of
    ``vectors`` with the query's own id don't count. Vectors that are null, zero or hold
    nulls or numbers that aren't finite take no part on either side, nor do rows without an
    id and vectors of another length than most.
    """
    value = F.col(vector_col).cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), value.alias("vector")).where(F.col("id").isNotNull() & usable)
    rows, asked = clean(vectors), clean(queries)
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    turn = rotation(size)
    same = F.size("vector") == size

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, query_ids, query_data in zip(*(batch[c].to_pylist() for c in ("ids", "vectors", "query_ids", "queries"))):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                own, wanted = np.frombuffer(data).reshape(-1, size), np.frombuffer(query_data).reshape(-1, size)
                norms, query_norms = _norms(own), _norms(wanted)
                codes, fits = encode(own / norms[:, None], turn)
                guess, error = estimate(codes, fits, wanted / query_norms[:, None], turn)
                guess[ids[:, None] == query_ids] = -np.inf
                reach = min(k, len(ids))
                sure = np.partition(guess - BOUND * error[:, None], len(ids) - reach, axis=0)[len(ids) - reach]
                possible = guess + BOUND * error[:, None] >= sure
                found = []
                for j, query in enumerate(wanted):
                    at = np.flatnonzero(possible[:, j] & (ids != query_ids[j]))
                    # Row sums don't depend on the block, so equal vectors get equal scores.
                    score = (own[at] * query).sum(axis=1) / (norms[at] * query_norms[j])
                    best = np.lexsort((ids[at], -score))[:k]
                    found.append((np.full(len(best), query_ids[j]), ids[at[best]], score[best]))
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    blocks = _pack(rows.where(same), VECTOR_BLOCK)
    wanted = _pack(asked.where(same), QUERY_BLOCK).toDF("query_ids", "queries")
    found = blocks.crossJoin(wanted).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every fiftieth vector, by id."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
