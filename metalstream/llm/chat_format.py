"""Conversations as prefix trees, so that turns they share are trained on once.

Each turn is formatted by a template and is a node; conversations that begin with the same
turns share these nodes. Nodes are laid out depth-first in one stream of characters. A node
carries the position of its first character in its conversation, and an attention interval:
just the characters from ``start`` up to ``visible_until`` descend from it and may attend to it.

A node is named by a digest of all turns up to it. Its key lists the turns after each fork on
the way to it, so sorting by key and depth gives the depth-first order, and no task or driver
ever holds a tree. Turns between forks add nothing to a key, so long conversations keep short
ones: a key with many forks needs as many other conversations that part from it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.session import work_root

START, END = "<|im_start|>", "<|im_end|>"
_HASH = 8

_NODE = "position long, segment string, loss_start int, loss_end int"


def escape(text: str) -> str:
    """``text`` without control strings: a backslash parts each ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The formatted turn, and where its text begins."""
    head = START + escape(role).replace("\n", "<|n|>") + "\n"
    return head + escape(text) + END + "\n", len(head)


def read_turn(segment: str) -> tuple[str, str]:
    """The role and the text of a formatted turn."""
    role, _, text = segment.removeprefix(START).partition("\n")
    return unescape(role.replace("<|n|>", "\n")), unescape(text[: -len(END) - 1])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A node for every turn, from turns in order of conversation and turn."""
    current, number, position = object(), 0, 0
    node, chain = b"", hashlib.blake2b()
    for batch in batches:
        out = []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if conv != current:
                current, number, position, node, chain = conv, 0, 0, b"", hashlib.blake2b(digest_size=16)
            segment, begin = format_turn(role or "", text or "")
            chain.update(hashlib.blake2b(segment.encode(), digest_size=16).digest())
            parent, node = node, chain.digest()
            end = len(segment) - len(END) - 1
            loss = (begin, end) if role == "assistant" else (0, 0)
            out.append((conv, number, node, parent, position, segment, *loss))
            number, position = number + 1, position + len(segment)
        kinds = pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.int32()
        columns = list(zip(*out)) or [[]] * len(kinds)
        names = ["conv_id", "number", "node", "parent", "position", "segment", "loss_start", "loss_end"]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, key`` from ``conv_id, node, forked`` in order of conversation and turn."""
    current, key = object(), b""
    for batch in batches:
        keys = []
        for conv, node, forked in zip(*(batch[c].to_pylist() for c in ("conv_id", "node", "forked"))):
            if conv != current:
                current, key = conv, b""
            if forked:
                key += node[:_HASH]
            keys.append(key)
        yield pa.record_batch([batch["node"], pa.array(keys, pa.binary())], ["node", "key"])


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Each turn (``conv_id, turn, role, text``) as a formatted node: ``conv_id, number, node,
    parent, position, segment, loss_start, loss_end``; the last two bound the text of an
    assistant's turn in its segment. Turns are ordered by ``turn``, then role and text. A null
    role or text is empty, and turns without ``conv_id`` are one conversation."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return _by_conversation(rows, "turn", "role", "text").mapInArrow(_paths, f"conv_id long, number long, node binary, parent binary, {_NODE}")


def pack_trees(paths: DataFrame) -> DataFrame:
    """Each distinct node of ``conversation_paths`` once: ``node, parent, number, position,
    segment, loss_start, loss_end, conversations`` and its place in the stream, ``start`` and
    ``visible_until``. In order of ``start`` the segments make the stream."""
    work_root(paths.sparkSession)
    parts = ["parent", "number", "position", "segment", "loss_start", "loss_end"]
    nodes = paths.groupBy("node").agg(F.first(F.struct(*parts)).alias("one"), F.count("*").alias("conversations"))
    nodes = nodes.select("node", "one.*", "conversations").checkpoint()

    forks = nodes.groupBy("parent").count().where("count > 1").select("parent")
    after = nodes.join(forks, "parent").select("node", F.lit(True).alias("forked"))
    marked = _by_conversation(paths.select("conv_id", "number", "node").join(after, "node", "left"), "number")
    keys = marked.select("conv_id", "node", "forked").mapInArrow(_keys, "node binary, key binary").groupBy("node").agg(F.first("key").alias("key"))
    sizes = nodes.select("node", "number", F.length("segment").cast("long").alias("size")).join(keys, "node")

    # Running sums inside each range of the order, then the sums of the ranges before.
    ordered = sizes.repartitionByRange("key", "number").withColumn("range", F.spark_partition_id()).checkpoint()
    before, start = {}, 0
    for r in ordered.groupBy("range").agg(F.sum("size").alias("size")).orderBy("range").collect():  # one row per task
        before[r["range"]], start = start, start + r["size"]
    starts = paths.sparkSession.createDataFrame(list(before.items()), "range int, before long")
    inside = F.sum("size").over(Window.partitionBy("range").orderBy("key", "number"))
    placed = ordered.withColumn("inside", inside).join(F.broadcast(starts), "range")
    placed = placed.select("node", "key", "size", (F.col("before") + F.col("inside") - F.col("size")).alias("start"))

    # Nodes with the same key are a chain, so what descends from any of them ends at one place:
    # where the last node ends whose key begins with theirs.
    ends = placed.groupBy("key").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    above = F.explode(F.sequence(F.lit(0), (F.length("key") / _HASH).cast("int"))).alias("level")
    ends = ends.select("key", "end", above).groupBy(F.substring("key", F.lit(1), F.col("level") * _HASH).alias("key"))
    ends = ends.agg(F.max("end").alias("visible_until"))
    return nodes.join(placed.join(ends, "key").select("node", "start", "visible_until"), "node")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
    current, some = None, False
    turns, loss, sums = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

    def done() -> tuple:
        return current, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2]

    for batch in batches:
        out = []
        for conv, segment, a, b in zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "loss_start", "loss_end"))):
            if not some or conv != current:
                if some:
                    out.append(done())
                current, some = conv, True
                turns, loss, sums = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            role, text = read_turn(segment)
            turns.update(f"{role}\n{text}\n".encode())
            learned = unescape(segment[a:b])
            loss.update(learned.encode())
            sums = [sums[0] + 1, sums[1] + len(learned), sums[2] + len(segment)]
        if out:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
    if some:
        yield pa.record_batch([pa.array([x], k) for x, k in zip(done(), kinds)], names)


def read_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` as trees and read every conversation back from them: its number of
    turns, digest of roles and texts, characters and digest of what is learned, and length."""
    work_root(turns.sparkSession)
    paths = conversation_paths(turns).checkpoint()
    routes = paths.select("conv_id", "number", "node")
    found = routes.join(pack_trees(paths).select("node", "segment", "loss_start", "loss_end"), "node")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _by_conversation(found, "number").mapInArrow(_digests, schema)
