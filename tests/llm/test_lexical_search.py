import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from metalstream.llm import lexical_search
from metalstream.llm.lexical_search import rank_documents
from metalstream.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, best=20):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(w for _, bag in bags for w in bag)
    n_docs, length = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    asked = defaultdict(list)
    for i, t in items:
        asked[i] += terms(t)
    out = set()
    for item, words in asked.items():
        found = []
        for i, bag in bags:
            if i is None or not bag:
                continue
            m = 100 - 25 + 25 * sum(bag.values()) * n_docs // length
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
            score = sum(weight(w) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in words if bag[w])
            if score > 0:
                found.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:best], 1)} if item is not None else set()
    return out


def test_benchmark_items_match_brute_force(spark, data_dir):
    docs, items = (read_table(spark, os.path.join(data_dir, "sf0.01"), t) for t in ("documents", "benchmark"))
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    got = [tuple(r) for r in rank_documents(docs, items).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("at_once", [1 << 19, 5])
def test_copies_ties_and_odd_rows(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", at_once)
    rng = random.Random(1)
    words = ["gold", "Silver", "ÉTÉ", "금값", "x1", "na no", "a-b", "the"]
    texts = [None, "", " .,; ", "gold " * 5000] + ["the gold price"] * 60 + [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(300)]
    rng.shuffle(texts)
    docs = [*enumerate(texts), (None, "gold gold")]
    items = [(1, "Gold the gold"), (2, "silver ÉTÉ été"), (3, None), (4, "absent words"), (5, "a b"), (5, "a 금값"), (None, "gold"), (6, "na no x1")]
    rows = spark.createDataFrame([(i, t, 9) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    got = [tuple(r) for r in rank_documents(rows, spark.createDataFrame(items, "item_id long, text string")).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "gold")], "doc_id long, text string"), spark.createDataFrame([(1, "gold")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
