import base64
import os
import tracemalloc

import pyarrow as pa
import tiktoken

from metalstream.llm import byte_bpe
from metalstream.llm.byte_bpe import decode, encode, read_vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def by_ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_rank_table_and_decode_to_the_text(spark):
    # Every character up to U+3100 beside letters and white space, and other made-up odd texts.
    texts = ["".join(f"{chr(c)}a{chr(c)}{chr(c)}  b {chr(c)}" for c in range(k, k + 64) if not 0xD800 <= c < 0xE000)
             for k in range(0, 0x3100, 64)]
    texts += [None, "", " ", "\n\n  x  \n", "it's <|endoftext|> we'll", "\U0001f600\U0001f44d\U0001f3fd" * 9, "a" * 30000, "naïve — “q”   　 x"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    vocabulary, ranks = read_vocabulary(), by_ranks()
    for row in decode(encode(docs, vocabulary), vocabulary).collect():
        text = row.text or ""
        assert row.ids == ranks.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        for i, a, b in zip(row.ids, row.char_starts, row.char_ends):
            assert ranks.decode_single_token_bytes(i) in text[a:b].encode()
        assert not row.ids or (row.char_starts[0], row.char_ends[-1]) == (0, len(text))


def test_empty_table(spark):
    vocabulary = read_vocabulary()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, vocabulary), vocabulary).collect() == []


def in_this_process(spark, monkeypatch):
    """What a task of ``encode`` runs over its Arrow batches."""
    docs = spark.createDataFrame([], "text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    return encode(docs, read_vocabulary())


def test_memory_does_not_grow_with_the_batch(spark, monkeypatch):
    run = in_this_process(spark, monkeypatch)
    batch = pa.record_batch({"text": [" ".join(f"w{i * k % 9973}" for i in range(400)) for k in range(1, 3001)]})
    list(run(iter([batch.slice(0, 1)])))  # loads the vocabulary
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in run(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 3000 and peak < 6 * batch.nbytes, peak / batch.nbytes


def test_ids_stay_right_when_remembered_pieces_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_PART_BYTES", 64)
    monkeypatch.setattr(byte_bpe, "_KNOWN_TOKENS", 40)
    texts = [f"text {i % 7} of  {i} words, wörter\n{'again ' * (i % 5)}" for i in range(100)]
    parts = in_this_process(spark, monkeypatch)(iter([pa.record_batch({"text": texts[:60]}), pa.record_batch({"text": texts[60:]})]))
    ranks = by_ranks()
    assert [ids for part in parts for ids in part["ids"].to_pylist()] == [ranks.encode_ordinary(t) for t in texts]
