"""Word positions and 64-bit hashes for whole Arrow text columns at once.

A word is a longest run of bytes other than space and ``\\t \\n \\v \\f \\r``. All functions work
on the UTF-8 bytes of a slice of rows, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LENGTH = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


class Words(NamedTuple):
    """Words of several texts: text ``i`` has words ``first[i]:first[i + 1]``, word ``k`` is
    ``data[starts[k]:ends[k]]``, and text ``i`` is ``data[at[i]:at[i + 1]]``."""

    data: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes ``data[s:e]`` for every pair of starts and ends.

    Eight bytes at a time are mixed in, so unlike a sum of powers no pattern of bytes makes
    different spans equal."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64) * _LENGTH + _STEP)
    left, done = np.flatnonzero(sizes > 0), 0
    while len(left):
        own = eights[starts[left] + done] & _FIRST_BYTES[np.minimum(sizes[left] - done, 8)]
        out[left] = mix((out[left] ^ own) + _STEP)
        done += 8
        left = left[sizes[left] > done]
    return out


def _joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + after)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``hashes[s:e]``, a few words at least one long, for every pair of starts and ends."""
    out = hashes[starts]
    for step in range(1, int((ends - starts).max(initial=1))):
        inside = starts + step < ends
        out[inside] = _joined(out[inside], hashes[starts[inside] + step])
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return flat, at - at[0]


def split_words(texts: pa.Array, between: np.ndarray = SPACE) -> Words:
    """The words of all texts: longest runs of bytes that aren't ``between`` words."""
    data, at = text_bytes(texts)
    word = ~between[data]
    begins, finishes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    finishes[:-1] &= ~word[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = word[edges]
    finishes[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, at, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, at))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """One hash per word; with ``lower``, A-Z count as a-z."""
    return span_hashes(_LOWER[words.data] if lower else words.data, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, position, hash)`` of every run of ``length`` words that lies in one text."""
    sizes = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Runs of 1, 2, 4 ... words, of which the binary digits of the length choose some.
    runs, size, found, done = hashes, 1, None, 0
    while done < length:
        if length & size:
            found = runs if found is None else _joined(found[: max(len(runs) - done, 0)], runs[done:])
            done += size
        runs, size = _joined(runs[: max(len(runs) - size, 0)], runs[size:]), size * 2
    return text, position, found[first[text] + position]


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``length`` words of each text as ascending hashes, with A-Z as a-z, and
    where those of each text begin. A text of fewer words is one run; one without words has none."""
    words = split_words(texts)
    count = np.diff(words.first)
    sizes = np.where(count > 0, np.maximum(count - length + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = words.first[text] + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = run_hashes(word_hashes(words, lower=True), starts, np.minimum(starts + length, words.first[text + 1]))
    order = np.lexsort((found, text))
    found = found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def cut_rows(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose rows' ``sizes`` add up to about ``most``, at least one row each."""
    block = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def pieces(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``most`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    return cut_rows(batch, sizes, most)
