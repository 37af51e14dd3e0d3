import os
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from metalstream.llm import merkle_manifest as M
from metalstream.sources.tables import read_table


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of ``nodes``, and for each the steps (before, after) of sibling digests."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for own, i in zip(steps, at):
            run = runs[i // 16]
            own.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes, at = [h("".join(r)) for r in runs], [i // 16 for i in at]
    return nodes[0], steps


def brute_force(rows):
    """``rows``: doc_id, source, lang, n_chars, text."""
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        own = sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[s] = own, *climb([leaf(r) for r in own])
    root, tops = climb([trees[s][1] for s in order])
    out = []
    for s, top in zip(order, tops):
        own, subroot, steps = trees[s]
        for r, path in zip(own, steps):
            text = r[4]
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf((*r[:4], text))
            for before, after in path + top:
                folded = h(before + folded + after)
            out.append((r[0], leaf(r), subroot, root, h("".join(b + a for b, a in path + top)), folded, folded == root))
    return sorted(map(str, out))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_brute_force(spark, data_dir, folder):
    docs = read_table(spark, os.path.join(data_dir, folder), "documents")
    want = brute_force([tuple(r) for r in docs.select("doc_id", "source", "lang", "n_chars", "text").collect()])
    assert sorted(str(tuple(r)) for r in M.document_manifest(spark, os.path.join(data_dir, folder)).collect()) == want


def test_sources_of_many_blocks(spark, monkeypatch):
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree int"
    rows = [(i, "big", "en", i % 3, f"Text {i}") for i in range(2 * M.BLOCK + 17)]
    rows += [(i, f"s{i}", None, None, None) for i in range(40)] + [(5, None, "", 0, "")] * 3 + [(None, "é", "x", 1, "A")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], schema).repartition(7)
    want = [w.rsplit(",", 2)[0] for w in brute_force(rows)]
    got = M.manifest(docs).collect()
    assert sorted(str(tuple(r)).rsplit(",", 2)[0] for r in got) == want and all(r.verified for r in got)
    assert M.manifest(docs.limit(0)).collect() == []
    assert len(M.manifest(docs.where("source = 'big'").limit(1)).collect()) == 1


def test_every_node_has_an_address_and_subtrees_lie_together():
    for levels in (1, 2, 3, 4):
        found = np.concatenate([M.address(levels, d, np.arange(M.RUN**d)) for d in range(levels)])
        assert sorted(found) == list(range(M.tree_size(levels)))
    below = np.concatenate([M.address(4, 2, np.array([3])), M.address(4, 3, np.arange(48, 64))])
    assert np.ptp(below) == 16  # a node and all below it
