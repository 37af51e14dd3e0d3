from collections import defaultdict

from pyspark.sql import functions as F

from metalstream.llm.sharding import assign_shards, number_rows


def sums(rows, value):
    out = defaultdict(int)
    for r in rows:
        out[r.shard] += value(r)
    return [out[s] for s in range(8)]


def test_sizes_are_near_equal_and_small_groups_stay_whole(spark):
    # A third of the rows share one text, and rows with few bytes hold many words.
    texts = ["the same text again"] * 2000 + [f"document {i} " + ("a " * 40 if i % 3 else "long-words-only " * (i % 11)) for i in range(4000)]
    texts += [None, "", " "] + ["twice over"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("shard", F.lit("x"))
    rows = number_rows(assign_shards(docs)).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted(enumerate(texts))
    for value in (lambda r: len(r.text or "") + 1, lambda r: len((r.text or "").split()), lambda r: 1):
        loads = sums(rows, value)
        assert max(loads) <= 1.02 * sum(loads) / 8
    assert len({r.shard for r in rows if r.text == "twice over"}) == 1
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_few_rows_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, "b")], "doc_id long, text string")
    rows = number_rows(assign_shards(docs)).collect()
    assert len(rows) == 4 and len({(r.shard, r.slot) for r in rows}) == 4
    assert number_rows(assign_shards(docs.limit(0))).collect() == []
