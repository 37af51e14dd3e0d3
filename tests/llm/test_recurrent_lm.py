import math
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from metalstream.llm import recurrent_lm as lm
from metalstream.sources.tables import read_table


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_base_score_matches_brute_force_and_the_model_beats_it(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").collect()}
    rows = lm.document_scores(spark, root).collect()
    counts = Counter(w for r in rows if not r.held_out for w in tokens(texts[r.doc_id]))
    total, held_out = sum(counts.values()), [r for r in rows if r.held_out]
    assert len(rows) == len(texts) and 0 < len(held_out) < len(rows) / 4
    for r in rows:
        own = tokens(texts[r.doc_id])
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    p = [rng.standard_normal(x) * 0.3 for x in ((lm.VOCABULARY, 48), (16, 48), (16, 32), (32,), (lm.VOCABULARY, 16), (lm.VOCABULARY,))]
    symbols, state = rng.integers(0, 200, (3, 6)), rng.standard_normal((3, 16))
    grads, _, _ = lm.gradients(p, symbols, state)
    for x, g in zip(p, grads):
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        loss = []
        for move in (1e-5, -2e-5):
            x[at] += move
            loss.append(lm.gradients(p, symbols, state)[2])
        x[at] += 1e-5
        assert math.isclose((loss[0] - loss[1]) / 2e-5, g[at], rel_tol=1e-4)


def test_the_rounds_learn_every_token_once():
    for size in (1, 64, 65, 5000):
        symbols = np.arange(1, size + 1)
        runs = [r for number in range(lm.ROUNDS) for r in lm.runs_of_round(symbols, number)]
        assert sorted(x for r in runs for x in r[1:] if x) == symbols.tolist()
        assert all(b in (a + 1, 0) for r in runs for a, b in zip(r, r[1:]))


def test_odd_rows(spark):
    texts = [None, "", "a A a", "b " * 30000, "b " * 30000, "never seen"]
    docs = spark.createDataFrame([(None if i == 2 else 1, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = lm.score(docs, F.coalesce(F.col("text") != "never seen", F.lit(True))).collect()
    assert sorted((r.n_tokens, r.n_known) for r in rows) == [(1, 1), (1, 1), (3, 1), (4, 4), (30001, 30001), (30001, 30001)]
    untrained = lm.score(docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.base_score == 0 and math.isfinite(r.score) for r in untrained)
    assert lm.score(docs.limit(0), F.lit(True)).collect() == []


def test_likelihood_matches_a_walk_word_by_word():
    rng = np.random.default_rng(3)
    p = [rng.standard_normal(x) * 0.3 for x in ((lm.VOCABULARY, 48), (16, 48), (16, 32), (32,), (lm.VOCABULARY, 16), (lm.VOCABULARY,))]
    first = np.array([0, 1, 71, 75, 110])
    symbols = rng.integers(0, lm.VOCABULARY, first[-1])
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    share = lambda x, k: x[k] - np.log(np.exp(x).sum())
    want = []
    for a, b in zip(first, first[1:]):
        state, before, total = np.zeros(16), 0, 0.0
        for symbol in symbols[a:b]:
            given, carried = p[0][before], state @ p[1]
            keep, reset = sigmoid(given[:16] + carried[:16]), sigmoid(given[16:32] + carried[16:32])
            state = keep * state + (1 - keep) * np.tanh(given[32:] + reset * carried[32:])
            c, w = divmod(symbol, lm.CLASS_WORDS)
            own = slice(c * lm.CLASS_WORDS, (c + 1) * lm.CLASS_WORDS)
            total += share(state @ p[2] + p[3], c) + share(p[4][own] @ state + p[5][own], w)
            before = symbol
        want.append(total)
    np.testing.assert_allclose(lm.log_likelihood(p, symbols, first), want, rtol=1e-5)
