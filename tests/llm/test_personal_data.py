import hashlib
import os
import re

from metalstream.llm.personal_data import estimate, find, mask, personal_data, propose
from metalstream.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15
                    or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits))):
                continue
            yield f"{kind}:{m.start()}:{m.end()}"


def test_base_spans_of_all_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").collect()}
    rows = personal_data(spark, root).collect()
    assert len(rows) == len(texts) and sum(r.n_email for r in rows) > 0
    for r in rows:
        want = list(base_spans(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert (r.spans or "").split(",")[: len(want)] == (want or (r.spans or "").split(",")[:0])


def test_odd_texts_and_masking(spark):
    # All values are made up for the test.
    texts = [
        "é😀 a@b.c_x@d.ef 1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255 +1 (555) 010-9999.", "a" * 20000 + "@x", "1" * 20000, None, "",
        "4111 1111 1111 1111-4111111111111111", "card 4111111111111111 and +4111111111111111", "@@ +1 ++49 30 1234567 -.- x@y", "a@b.cc " * 3000,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = find(docs).cache()
    for r in found.collect():
        got = [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in PATTERNS]
        assert got == list(base_spans(r.text)), r.text[:50]
        assert all(r.text[s.start : s.end] == s.value for s in r.spans)
    masked = {r.doc_id: r.text for r in mask(found).collect()}
    assert masked[6] == "card [CARD] and +[CARD]" and masked[3] is None and masked[8] == "[EMAIL] " * 3000
    assert masked[0].startswith("é😀 [EMAIL][EMAIL] [IP].[IP] 300.1.1.1 [IP] [PHONE].")
    assert find(docs.limit(0)).collect() == []


def test_secrets_of_any_length_are_proposed(spark):
    for size in (24, 1600, 100_000):
        key = ("Zm9v/YmFy+" * size)[:size]  # made up for the test
        docs = spark.createDataFrame([(f"key: {key} end",)], "text string")
        assert [(s.kind, s.value) for s in propose(docs).first().proposed] == [("secret", key)]


def test_reliable_labelers_outvote_a_random_one():
    # 900 true and 900 false spans; two labelers are nearly always right and the third is not.
    counts = {("email", a, b, c): (430 if a == b else 20) for a in (True, False) for b in (True, False) for c in (True, False)}
    sure = estimate(counts)
    assert sure["email", True, True, False] > 0.9 and sure["email", False, False, True] < 0.1
