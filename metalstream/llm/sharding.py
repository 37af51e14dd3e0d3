"""Shards balanced in bytes, tokens and rows at once, by vector bin packing.

The items to pack are groups of equal texts. Groups too small to matter alone are packed as
bundles of many (by hash), and a group larger than half a shard is cut, so the number of
items has a fixed bound whatever the corpus, and the placement itself is a small loop. Each
item goes to the shard where the dot product of its sizes with the shard's free capacity is
highest, largest items first.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.session import work_root
from metalstream.sources.tables import read_table

SHARDS = 8
BUNDLES = 4096  # bundles of small groups; a group above this share of any size is an item of its own
BLOCKS = 1024  # blocks per shard in which rows are numbered
_SIZES = ["bytes", "tokens", "rows"]


def _place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``sizes`` has a row per item and a column per kind of size."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    free = np.full((shards, share.shape[1]), 1 / shards)
    out = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        out[i] = np.argmax(free @ share[i])
        free[out[i]] -= share[i]
    return out


def assign_shards(docs: DataFrame, shards: int = SHARDS, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0), such that UTF-8 bytes (plus 1 a row), words and rows are
    each near equal. Equal texts share a shard unless they fill more than half of one; such a
    group is dealt by ``id_col``, so only rows equal in both can't be parted.

    Null texts are a group of their own without bytes or words; an empty table gives an
    empty result. A column ``shard`` in ``docs`` is replaced.
    """
    work_root(docs.sparkSession)
    text = F.col(text_col)
    sized = docs.drop("shard").withColumns({
        "_group": F.xxhash64(text),
        "_part": F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), F.lit(4 * shards)),
    })
    words = F.size(F.split(F.trim(F.translate(text, "\t\n\x0b\f\r", "     ")), " +"))
    parts = sized.groupBy("_group", "_part").agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("bytes"),
        F.sum(F.coalesce(words, F.lit(0))).alias("tokens"), F.count("*").alias("rows"),
    ).checkpoint()
    sums = [F.sum(c).alias(c) for c in _SIZES]
    total = parts.agg(*sums).first()
    groups = parts.groupBy("_group").agg(*sums)
    over = lambda share: F.greatest(*[F.col(c) / F.lit(max(total[c] or 0, 1)) for c in _SIZES]) > share
    bundle = F.pmod("_group", F.lit(BUNDLES))
    none = F.lit(-1).cast("long").alias("_part")
    small = groups.where(~over(1 / BUNDLES)).groupBy(bundle.alias("_group")).agg(*sums)
    whole = groups.where(over(1 / BUNDLES) & ~over(0.5 / shards)).select("_group", none, *_SIZES)
    cut = parts.join(groups.where(over(0.5 / shards)).select("_group"), "_group").select("_group", "_part", *_SIZES)
    # At most BUNDLES bundles, 3 * BUNDLES whole groups, and 6 * shards groups in 4 * shards parts.
    items = [(False, r) for r in small.select("_group", none, *_SIZES).collect()]
    items += [(True, r) for r in whole.unionByName(cut).collect()]
    sizes = np.array([[r[c] for c in _SIZES] for _, r in items], float).reshape(-1, len(_SIZES))
    rows = [(large, r["_group"], r["_part"], s) for (large, r), s in zip(items, _place(sizes, shards).tolist())]
    plan = docs.sparkSession.createDataFrame(rows, "_large boolean, _key long, _part long, shard int")
    alone = plan.where("_large").groupBy(F.col("_key").alias("_group")).agg(
        F.map_from_entries(F.collect_list(F.struct("_part", "shard"))).alias("_own"))
    bundles = plan.where("not _large").select(F.col("_key").alias("_bundle"), F.col("shard").alias("_shared"))
    joined = sized.withColumn("_bundle", bundle).join(F.broadcast(alone), "_group", "left").join(F.broadcast(bundles), "_bundle", "left")
    own = F.coalesce(F.try_element_at("_own", F.lit(-1).cast("long")), F.try_element_at("_own", F.col("_part")))
    return joined.select(*docs.drop("shard").columns, F.coalesce(own, "_shared").alias("shard"))


def number_rows(placed: DataFrame, id_col: str = "doc_id", blocks: int = BLOCKS) -> DataFrame:
    """``placed`` with ``slot``: the row's number in its ``shard``, from 0 without gaps. Rows are
    numbered in blocks by hash of ``id_col``, so no task sorts a whole shard. A column
    ``slot`` in ``placed`` is replaced."""
    rows = placed.drop("slot").withColumn("_block", F.pmod(F.xxhash64(id_col), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "_block").count()
    starts = counts.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(id_col))
    numbered = rows.withColumn("slot", inside).join(F.broadcast(starts), ["shard", "_block"])  # shards * blocks rows
    return numbered.select(*placed.drop("slot").columns, (F.col("slot") - 1 + F.col("_start")).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` of Parquet files for each shard."""
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    placed = assign_shards(read_table(spark, root, "documents").select("doc_id", "text"))
    digest = placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
    ).checkpoint()
    return number_rows(digest).withColumn("grown_shard", F.lit(None).cast("int"))
