import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from metalstream.llm.shingle_join import _prefix, similar_documents
from metalstream.sources.tables import read_table


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))} if words else set()


def brute_force(rows, length=4, percent=85):
    """Size and smallest linked id of each document, comparing all that share a shingle."""
    sets = {i: shingles(t, length) for i, t in rows}
    holders, root = defaultdict(set), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        shared = defaultdict(int)
        for s in own:
            for j in holders[s]:
                shared[j] += 1
            holders[s].add(i)
        for j, both in shared.items():
            if 100 * both >= percent * (len(own) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(s), find(i)) for i, s in sets.items()}


def edited(rng, base, edits):
    words = base[:]
    for at in rng.sample(range(len(base)), edits):
        words[at] = f"new{rng.randrange(10**9)}"
    return words


def test_documents_match_brute_force(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    want = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert {tuple(r) for r in similar_documents(docs).collect()} == want


@pytest.mark.parametrize("original", [True, False])
def test_crowds_of_edited_copies_and_a_shared_passage(spark, original):
    rng = random.Random(4)
    texts = [None, "", " \t", "Short text", "short TEXT", "short", "x " * 30000, "a b c d", "a b c d a b c d"]
    for size in (60, 150):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(base)] * original
        texts += [" ".join(edited(rng, base, rng.randint(1, 5))) for _ in range(300)]
        texts += [" ".join(base[: rng.randint(size // 2, size)]) for _ in range(20)]
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [passage + " " + " ".join(f"u{rng.randrange(10**9)}" for _ in range(rng.randint(3, 20))) for _ in range(200)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_shingles int").repartition(4)
    assert {tuple(r) for r in similar_documents(docs).collect()} == brute_force(rows)


def test_similar_sets_share_the_required_part_of_their_prefixes():
    rng = np.random.default_rng(2)
    for _ in range(2000):
        size = int(rng.integers(1, 60))
        own = rng.integers(0, 2**63, size).astype(np.uint64)
        other = np.concatenate([own[rng.random(size) < 0.95], rng.integers(0, 2**63, rng.integers(0, 5)).astype(np.uint64)])
        known = np.unique(rng.choice(own, size // 2 + 1) >> np.uint64(32))
        counts = known, rng.integers(16, 5000, len(known))
        both = len(np.intersect1d(own, other))
        if len(other) and 100 * both >= 85 * (size + len(other) - both):
            (a, x, _), (b, y, _) = (_prefix(np.sort(s), counts, 85) for s in (own, other))
            assert len(np.intersect1d(x, y)) >= min(a, b)


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a b"), (7, "a b"), (8, None)], "doc_id long, text string")
    got = sorted(map(str, similar_documents(docs).select("doc_id", "component_id").collect()))
    assert got == ["Row(doc_id=7, component_id=7)"] * 2 + ["Row(doc_id=8, component_id=8)"] + ["Row(doc_id=None, component_id=None)"] * 2
    assert similar_documents(docs.limit(0)).collect() == []
