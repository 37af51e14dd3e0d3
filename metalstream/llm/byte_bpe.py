"""Byte-level BPE encoding with character offsets, and decoding, over Arrow batches.

The split pattern of a byte-level tokenizer never lets a token run from a visible character
into white space, so a text may be cut before each run of white space without changing its
tokens. A task remembers the ids of the pieces it has met and copies them to every place where
they occur, so it can work on small parts of a batch and still encodes few pieces twice.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from metalstream.llm.words import SPACE, cut_rows, pieces, span_hashes, text_bytes
from metalstream.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"

_TEXT_BYTES = 1 << 12  # in a text for the tokenizer
_TEXTS = 1 << 5  # given to the tokenizer at once
_PART_BYTES = 1 << 19  # encoded at once
_KNOWN_TOKENS = 1 << 19  # remembered
_PART_TOKENS = 1 << 19  # decoded at once

# Second to last bytes of the UTF-8 forms of white space beyond ASCII (and of other characters).
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81, 0xA0])


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file's content. ``folder`` defaults to the variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters stand for themselves, the other bytes follow in order from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def _tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    out = Tokenizer.from_str(vocabulary)
    out.encode_special_tokens = True
    return out


@cache
def _token_bytes(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in order of id, and where each begins."""
    content, alphabet = json.loads(vocabulary), byte_alphabet()
    tokens = {i: bytes(alphabet[c] for c in t) for t, i in content["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    by_id = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(by_id), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in by_id])])


def _spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``begins[0], begins[0] + 1, ...`` for ``sizes[0]`` numbers, then on from ``begins[1]``."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _cuts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, and at white space behind a visible character."""
    cut = np.zeros(len(data), bool)
    before = data[:-1]
    visible = (before > 32) & (before < 127)
    wide = before > 127
    wide[1:] &= ~_WIDE_SPACE[data[:-2]]
    cut[1:] = SPACE[data[1:]] & (visible | wide)
    cut[at[at < len(data)]] = True
    return np.flatnonzero(cut)


def _encode_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces ``data[starts:ends]``, one after another, and how many each has.

    Pieces go to the tokenizer many at a time. A new text begins where two neighbours would
    not be cut apart again."""
    lengths = ends - starts
    at = np.concatenate([[0], np.cumsum(lengths)])
    joined = data[_spread(starts, lengths)]
    new = ~np.isin(at[:-1], _cuts(joined, np.zeros(1, np.int64)))
    block = at[:-1] // _TEXT_BYTES
    new[1:] |= block[1:] != block[:-1]
    new[:1] = True
    cuts = np.append(at[:-1][new], len(joined)).tolist()
    flat = joined.tobytes()
    texts = [flat[a:b].decode() for a, b in zip(cuts, cuts[1:])]
    found, encode_batch = [np.empty(0, np.int32)], _tokenizer(vocabulary).encode_batch
    for i in range(0, len(texts), _TEXTS):
        found += [np.asarray(x.ids, np.int32) for x in encode_batch(texts[i : i + _TEXTS], add_special_tokens=False)]
    ids = np.concatenate(found)
    token_at = np.concatenate([[0], np.cumsum(np.diff(_token_bytes(vocabulary)[1])[ids])])
    return ids, np.diff(np.searchsorted(token_at, at))


class _Known:
    """Ids of the pieces met so far, by hash. With more than ``_KNOWN_TOKENS`` it begins anew."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.begins, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces ``data[starts:ends]``, one after another, and how many each has."""
        if len(self.ids) > _KNOWN_TOKENS:
            self._forget()
        hashes, one, each = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        ids, sizes = _encode_pieces(data, starts[one[new]], ends[one[new]], self.vocabulary)
        at = np.searchsorted(self.hashes, hashes[new])
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes[new])
        self.ids = np.append(self.ids, ids)
        place = np.searchsorted(self.hashes, hashes)[each]
        return self.ids[_spread(self.begins[place], self.sizes[place])], self.sizes[place]


def _encoded(texts: pa.Array, known: _Known) -> tuple[pa.Array, ...]:
    """Lists of ids, and of the first and the last character plus one of each token."""
    data, at = text_bytes(texts)
    starts = _cuts(data, at)
    ids, sizes = known.encode(data, starts, np.append(starts[1:], len(data)))
    lists = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, at)].astype(np.int32)
    token_at = np.concatenate([[0], np.cumsum(np.diff(_token_bytes(known.vocabulary)[1])[ids])])
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)], dtype=np.int32)
    base = np.repeat(characters[at[:-1]], np.diff(lists))
    columns = ids, characters[token_at[:-1] + 1] - 1 - base, characters[token_at[1:]] - base
    return tuple(pa.ListArray.from_arrays(pa.array(lists), pa.array(x, pa.int32())) for x in columns)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the token ids of ``text_col`` and, for each token, the characters it
    covers: ``ids``, ``char_starts`` and ``char_ends`` (arrays of int, ends exclusive).

    A token that holds only part of a character covers that character. Strings of special
    tokens in a text are plain text. A null or empty text has no tokens. Columns of these
    three names in ``docs`` are replaced. ``vocabulary`` is the content of the tokenizer file.
    """
    names = ("ids", "char_starts", "char_ends")
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(vocabulary)
        for batch in batches:
            for part in pieces(batch, text_col, _PART_BYTES):
                yield pa.record_batch([*part.columns, *_encoded(part[text_col], known)], [*part.schema.names, *names])

    added = [StructField(name, ArrayType(IntegerType())) for name in names]
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes of the tokens in ``ids``. They are a whole text
    again for all ids of one; a part of them may begin or end inside a character, so they
    stay bytes. Null ids give no bytes. A column ``decoded`` in ``tokens`` is replaced."""
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, token_at = _token_bytes(vocabulary)
        for batch in batches:
            for part in cut_rows(batch, np.asarray(batch["ids"].value_lengths().fill_null(0)), _PART_TOKENS):
                lists = part["ids"]
                sizes = np.asarray(lists.value_lengths().fill_null(0))
                ids = lists.flatten().to_numpy()
                lengths = np.diff(token_at)[ids]
                at = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
                data = table[_spread(token_at[ids], lengths)]
                buffers = [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, buffers)
                yield pa.record_batch([*part.columns, decoded], [*part.schema.names, "decoded"])

    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField("decoded", BinaryType())]))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, digest of the decoded bytes, and how
    many tokens hold no whole character."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    vocabulary = read_vocabulary()
    encoded = encode(docs, vocabulary)
    part = F.size(F.array_distinct("char_starts"))
    encoded = encoded.select("doc_id", "ids", (F.size("ids") - part).cast("long").alias("n_shared_characters"))
    return decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "n_shared_characters",
    )
