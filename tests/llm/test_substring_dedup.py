import random
import re
from collections import Counter

from metalstream.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages


def brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        cut = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((" ".join(x for i, x in enumerate(w) if i not in cut), len(w), len(cut)))
    return out


def test_differences_of_the_cover_give_every_shift():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_matches_brute_force_on_odd_texts(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["de", "größe", "a", "été", "x1", "the"]) + str(rng.randrange(400))
    shared = [word() for _ in range(60)]
    texts = [None, "", " \n\t ", "one", "loop " * 80, " ".join(shared[:34]), "\x0b".join(shared[:35])]
    for k in range(60):
        cut = rng.randrange(20)
        body = [word() for _ in range(rng.randrange(70))] + shared[cut : cut + rng.randrange(20, 60)] + [word()]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(body) + rng.choice(["", "\n"]))
    texts += [texts[8], texts[9], " ".join(word() for _ in range(5000))]
    # The column n_words clashes with one of the result and is replaced.
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    got = Counter((r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, buckets=7).collect())
    assert got == Counter(brute_force(texts, 35))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
