import re

import numpy as np
import pyarrow as pa

from metalstream.llm.words import shingle_sets, split_words, window_hashes, word_hashes


def patterned(n, a="a", b="b"):
    """A text whose letters follow the parity of the ones in their position, which sums of powers
    can't tell from its mirror image."""
    return "".join(b if bin(i).count("1") % 2 else a for i in range(n))


def test_patterned_words_have_hashes_of_their_own():
    texts = [patterned(n, *pair) for n in (1024, 2048, 4096) for pair in ("ab", "ba")]
    assert len(set(word_hashes(split_words(pa.array([" ".join(texts)]))))) == 6


def test_patterned_windows_have_hashes_of_their_own():
    texts = pa.array([" ".join(patterned(2048, *pair)) for pair in ("ab", "ba")])
    words = split_words(texts)
    text, _, found = window_hashes(word_hashes(words), words.first, 2048)
    assert list(text) == [0, 1] and found[0] != found[1]


def test_windows_are_equal_where_their_words_are():
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("xyz"), n)) for n in (0, 3, 7, 50, 200)] + [None]
    words = split_words(pa.array(texts))
    for length in (1, 2, 3, 5, 6):
        own = [(i, j, tuple((t or "").split()[j : j + length])) for i, t in enumerate(texts) for j in range(len((t or "").split()) - length + 1)]
        text, position, found = window_hashes(word_hashes(words), words.first, length)
        assert [(i, j) for i, j, _ in own] == list(zip(text, position))
        assert len(set(found)) == len({w for *_, w in own}) == len({(w, h) for (*_, w), h in zip(own, found)})


def test_shingle_sets_of_short_long_and_missing_texts():
    texts = ["A b  c d\te", "a b", "", None, "a b c d a b c d a", "é" * 30 + " x"]
    found, first = shingle_sets(pa.array(texts), 4)
    sizes = [len({tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))}) if w else 0 for w in (re.findall(r"\S+", (t or "").lower()) for t in texts)]
    assert list(np.diff(first)) == sizes
    assert set(found[: first[1]]) & set(found[first[4] : first[5]])  # a b c d
