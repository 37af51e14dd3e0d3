import os
import random
import re
from collections import defaultdict

from metalstream.llm.near_dedup import near_duplicates
from metalstream.sources.tables import read_table


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """The smallest linked id of each document, comparing all that share a shingle."""
    sets = {i: shingles(t) for i, t in rows}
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
            if 100 * both >= 75 * (len(own) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_documents_match_brute_force(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    want = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want


def test_a_crowd_of_near_copies_and_odd_rows(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    rows = [(1000, None), (1001, ""), (1002, "Short text"), (1003, "short TEXT"), (1004, "short"), (1005, "x " * 30000)]
    for i in range(400):
        words = base[:]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(120)] = f"new{rng.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(4)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_heavily_edited_copies_that_resemble_few_others(spark):
    rng = random.Random(5)
    rows = []
    for crowd in range(3):
        base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        rows.append((len(rows), " ".join(base)))
        for _ in range(1000):
            words = base[:]
            for at in rng.sample(range(300), rng.randint(1, 8)):
                words[at] = f"new{rng.randrange(10**9)}"
            rows.append((len(rows), " ".join(words)))
    want = set()
    for crowd in range(3):
        want |= brute_force(rows[crowd * 1001 : (crowd + 1) * 1001])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a b"), (7, "a b")], "doc_id long, text string")
    got = sorted(map(str, near_duplicates(docs).collect()))
    assert got == ["Row(doc_id=7, n_shingles=1, component_id=7, kept=True)"] * 2 + ["Row(doc_id=None, n_shingles=1, component_id=None, kept=True)"] * 2
    assert near_duplicates(docs.limit(0)).collect() == []


def test_a_crowd_that_is_alike_but_not_enough(spark):
    rng = random.Random(6)
    common = [f"w{i}" for i in range(170)]
    rows = [(i, " ".join(common + [f"u{rng.randrange(10**9)}" for _ in range(rng.randint(25, 60))])) for i in range(1500)]
    rows += [(2000 + i, text + " again") for i, text in rows[::50]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)
