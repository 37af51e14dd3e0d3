import math
import os
import random
from itertools import combinations

from metalstream.llm.decontamination import MASKS, SAME, WINDOW, benchmark_leaks, benchmark_overlaps
from metalstream.sources.tables import read_table


def test_whole_items_in_documents_are_found_and_nothing_else(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = read_table(spark, root, "documents").collect()
    items = read_table(spark, root, "benchmark").collect()
    want = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
    assert want and {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, root).collect()} == want


def test_substituted_words_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(10**6)}"
    item, short = [word() for _ in range(30)], [word() for _ in range(10)]
    edited = [word() if i in (3, 11, 19, 27) else w for i, w in enumerate(item)]
    half = [word() if i % 2 else w for i, w in enumerate(item)]
    body = lambda passage: " ".join([word() for _ in range(20)] + passage + [word() for _ in range(9)])
    texts = [body(item), body(edited).upper(), body(half), ",\n".join(item[5:]), None, "", body(item[:12]), body(short), " ".join(item * 900)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, ""), (5, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs, benchmark).collect()}
    assert set(found) == {(0, 1), (1, 1), (3, 1), (7, 2), (8, 1)}
    assert (found[0, 1].start, found[0, 1].n_same, found[3, 1].start) == (20, 20, -5)
    assert benchmark_overlaps(docs.limit(0), benchmark).collect() == benchmark_overlaps(docs, benchmark.limit(0)).collect() == []


def test_masks_leave_a_seed_whole_wherever_words_are_substituted():
    for size in range(1, WINDOW + 1):
        masks = MASKS[max(n for n in MASKS if n <= size)]
        seeds = [{at + k for k, bit in enumerate(m) if bit == "1"} for m in masks for at in range(size - len(m) + 1)]
        for replaced in combinations(range(size), size - math.ceil(SAME * size)):
            assert any(seed.isdisjoint(replaced) for seed in seeds), (size, replaced)


def test_short_items_and_substitutions_at_any_place(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(10**6)}"
    items, docs, want = [], [], set()
    for size in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 15, 20):
        item = [word() for _ in range(size)]
        items.append((size, " ".join(item)))
        most = size - math.ceil(SAME * size)
        for n in (0, most, most, most, most + 1):
            replaced = rng.sample(range(size), n)
            passage = [word() if i in replaced else w for i, w in enumerate(item)]
            if n <= most:
                want.add((len(docs), size))
            docs.append((len(docs), " ".join([word(), *passage, word()])))
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
