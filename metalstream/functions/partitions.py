"""The partition that a topic's producers choose for a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FACTOR = 0x5BD1E995  # below 2^31, so its product with 32 bits fits a bigint
_SEED = 0x9747B28C


def _low(x: Column) -> Column:
    return x.bitwiseAND(F.lit(0xFFFFFFFF))


def _folded(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftright(x, bits))


def key_partition(key: Column, partitions: int) -> Column:
    """The partition of a non-null binary ``key``: its 32-bit MurmurHash2 without the top bit, modulo
    ``partitions``."""
    size = F.octet_length(key)
    # Each step is a pass over the words of four bytes (the last may be shorter), so none is computed twice.
    starts = F.when(size > 0, F.sequence(F.lit(1), size, F.lit(4))).otherwise(F.array().cast("array<int>"))
    digits = F.transform(starts, lambda at: F.hex(F.substring(key, at, F.lit(4))))
    swapped = F.transform(digits, lambda d: F.concat(*[F.substring(d, at, 2) for at in (7, 5, 3, 1)]))
    words = F.transform(swapped, lambda d: F.conv(d, 16, 10).cast("bigint"))
    whole = F.slice(words, F.lit(1), F.floor(size / 4).cast("int"))
    mixed = F.transform(F.transform(whole, lambda w: _low(w * _FACTOR)), lambda w: _low(_folded(w, 24) * _FACTOR))
    found = F.aggregate(mixed, F.lit(_SEED).bitwiseXOR(size.cast("bigint")), lambda h, w: _low(h * _FACTOR).bitwiseXOR(w))
    rest = F.when(size % 4 == 0, F.array().cast("array<bigint>")).otherwise(F.slice(words, -1, 1))
    found = F.aggregate(rest, found, lambda h, w: _low(h.bitwiseXOR(w) * _FACTOR))
    for bits, factor in ((13, _FACTOR), (15, 1)):
        found = F.transform(F.array(found), lambda h: _low(_folded(h, bits) * factor))[0]
    return (found.bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
