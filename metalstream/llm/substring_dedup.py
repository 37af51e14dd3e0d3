"""Removal of long passages that occur more than once in a corpus.

A word goes if some window of ``window`` consecutive words that covers it has the same
words as a window elsewhere (in another document or at another place of the same one).

Finding equal windows by hashing each of them would shuffle one row per word. Instead only
the positions of a *difference cover* are hashed: a set D of residues modulo P such that
for any two positions some shift below P takes both into D. Two equal windows therefore
share an equal, shorter window (an anchor) that starts at a covered position in both. The
first exchange finds anchors that occur twice; the second hashes whole windows, but only
those that hold such an anchor, and so extends each match to its full length exactly.

Hashes travel packed, many to a row, and each batch reports a hash that it has seen twice
itself only once, so a passage in a third of all documents loads no task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from metalstream.llm.words import pieces, split_words, window_hashes, word_hashes
from metalstream.sources.tables import read_table

WINDOW = 35
PERIOD = 21
# Differences of these residues give every residue modulo 21.
COVER = (0, 1, 4, 14, 16)

KEY, STARTS = "_passage_key", "_passage_starts"
_PACKED = "bucket int, docs binary, doc binary, starts binary, hashes binary, known binary"

Hashed = tuple[np.ndarray, np.ndarray, np.ndarray]


def _planes(x: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that the zeros of small numbers compress."""
    return np.ascontiguousarray(x.astype(np.uint32)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(x: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _pack(keys: np.ndarray, found: Hashed, buckets: int) -> Iterator[tuple]:
    """Rows of ``_PACKED`` for one batch: hashes by bucket, and, without hashes, the places
    of those that the batch itself holds twice."""
    order = np.argsort(found[2], kind="stable")
    doc, start, value = (x[order] for x in found)
    again = np.zeros(len(value), bool)
    again[1:] = value[1:] == value[:-1]
    known = again.copy()
    known[:-1] |= again[1:]
    if known.any():
        rows, local = np.unique(doc[known], return_inverse=True)
        yield int(keys[rows[0]] % buckets), keys[rows].tobytes(), _planes(local), _planes(start[known]), b"", b""
    doc, start, value, known = (x[~again] for x in (doc, start, value, known))
    bucket = ((value >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[b], cuts[b + 1])
        rows, local = np.unique(doc[part], return_inverse=True)
        yield int(b), keys[rows].tobytes(), _planes(local), _planes(start[part]), value[part].tobytes(), known[part].tobytes()


def _repeated_in_bucket(table: pa.Table) -> pa.Table:
    """``key, start`` of each hash that occurs twice in one bucket or was seen twice before."""
    keys, starts, values, known, settled = [], [], [], [], []
    for docs, doc, start, value, twice in zip(*(table[c].to_pylist() for c in ("docs", "doc", "starts", "hashes", "known"))):
        keys.append(np.frombuffer(docs, np.int64)[_numbers(doc)])
        starts.append(_numbers(start))
        settled.append(np.full(len(starts[-1]), not value))
        values.append(np.frombuffer(value, np.uint64) if value else np.zeros(len(starts[-1]), np.uint64))
        known.append(np.frombuffer(twice, bool) if value else np.zeros(len(starts[-1]), bool))
    keys, starts, values, known, settled = (np.concatenate(x) for x in (keys, starts, values, known, settled))
    open_ = np.flatnonzero(~settled)
    _, group, count = np.unique(values[open_], return_inverse=True, return_counts=True)
    hit = (count > 1) | (np.bincount(group, known[open_], len(count)) > 0)
    # What a batch knew to be repeated it has reported itself.
    out = np.concatenate([np.flatnonzero(settled), open_[hit[group] & ~known[open_]]])
    return pa.table({KEY: keys[out], "start": starts[out].astype(np.int32)})


def _repeated(docs: DataFrame, text_col: str, hashed: Callable[[pa.RecordBatch], Hashed], buckets: int) -> DataFrame:
    """``KEY, STARTS``: the positions whose hash by ``hashed`` occurs more than once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "docs", "doc", "starts", "hashes", "known"]
        kinds = [pa.int32(), *[pa.binary()] * 5]
        for batch in batches:
            found, rows = [], 0
            for piece in pieces(batch, text_col):
                doc, start, value = hashed(piece)
                found.append((doc + rows, start, value))
                rows += piece.num_rows
            if not rows:
                continue
            merged = tuple(np.concatenate(x) for x in zip(*found))
            for row in _pack(batch[KEY].to_numpy(), merged, buckets):
                yield pa.record_batch([pa.array([v], t) for v, t in zip(row, kinds)], names)

    packed = docs.mapInArrow(pack, _PACKED)
    places = packed.groupBy("bucket").applyInArrow(_repeated_in_bucket, f"{KEY} long, start int")
    return places.groupBy(KEY).agg(F.collect_list("start").alias(STARTS))


def _marks(starts: pa.Array, first: np.ndarray, total: int, reach: int) -> np.ndarray:
    """For every word, how many of the positions in ``starts`` (one list for each text) lie
    at most ``reach - 1`` words before it in its text."""
    text = np.repeat(np.arange(len(starts)), np.diff(starts.offsets.to_numpy()) if len(starts) else 0)
    begin = first[text] + starts.flatten().to_numpy()
    steps = np.bincount(begin, minlength=total + 1) - np.bincount(np.minimum(begin + reach, first[text + 1]), minlength=total + 1)
    return np.cumsum(steps)[:total]


def _lists(batch: pa.RecordBatch) -> pa.ListArray:
    return pa.array(batch[STARTS].to_pylist(), pa.list_(pa.int32())).fill_null([])


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = WINDOW,
                             buckets: int | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, and the columns ``n_words``
    (before) and ``n_removed``; columns of these names in ``docs`` are replaced.

    The kept words are joined by one space. A null or blank text becomes the empty text.
    Repeated rows count as separate documents, so their passages repeat. ``buckets`` is the
    number of groups the hashes are dealt into (default: the session's shuffle partitions);
    each must fit a task's memory.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    covered = np.isin(np.arange(PERIOD), COVER)
    anchor = window - PERIOD + 1

    def anchors(batch: pa.RecordBatch) -> Hashed:
        words = split_words(batch[text_col])
        text, position, value = window_hashes(word_hashes(words), words.first, anchor)
        at = covered[position % PERIOD]
        return text[at], position[at], value[at]

    def windows(batch: pa.RecordBatch) -> Hashed:
        words = split_words(batch[text_col])
        text, position, value = window_hashes(word_hashes(words), words.first, window)
        # A window holds an anchor that starts in its first PERIOD words.
        ahead = np.zeros(len(words.starts) + 1, np.int64)
        begin = _marks(_lists(batch), words.first, len(words.starts), 1)
        np.cumsum(begin, out=ahead[1:])
        start = words.first[text] + position
        at = ahead[start + PERIOD] > ahead[start]
        return text[at], position[at], value[at]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_col):
                yield _without(piece, text_col, window)

    extra = ("n_words", "n_removed")
    keyed = docs.drop(*extra).withColumn(KEY, F.xxhash64(*[c for c in docs.columns if c not in extra]))
    found = _repeated(keyed, text_col, anchors, buckets)
    again = _repeated(keyed.join(found, KEY), text_col, windows, buckets)
    joined = keyed.join(again, KEY, "left")
    schema = StructType([*keyed.drop(KEY).schema, *(StructField(c, LongType()) for c in extra)])
    return joined.select(*keyed.drop(KEY).columns, STARTS).mapInArrow(cut, schema)


def _without(batch: pa.RecordBatch, text_col: str, window: int) -> pa.RecordBatch:
    """``batch`` with the words covered by the windows at ``STARTS`` cut from its texts."""
    words = split_words(batch[text_col])
    kept = _marks(_lists(batch), words.first, len(words.starts), window) == 0
    starts, ends = words.starts[kept], words.ends[kept]
    rank = np.concatenate([[0], np.cumsum(kept)])[words.first]
    spaced = np.ones(len(ends), bool)
    spaced[rank[1:][np.diff(rank) > 0] - 1] = False  # no space after a text's last word
    sizes = ends - starts + spaced
    data = words.data.copy()
    data[ends[spaced]] = 32
    at = np.concatenate([[0], np.cumsum(sizes)])
    source = np.repeat(starts - at[:-1], sizes) + np.arange(at[-1])
    text = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(at[rank].astype(np.int32)), pa.py_buffer(data[source]))
    n_words, n_kept = np.diff(words.first), np.diff(rank)
    names = [c for c in batch.schema.names if c != STARTS]
    columns = [text if c == text_col else batch[c] for c in names]
    return pa.record_batch([*columns, pa.array(n_words), pa.array(n_words - n_kept)], [*names, "n_words", "n_removed"])


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, removed words and the digest of the text that is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
