"""Records and consumer groups find their place when a topic gets another number of partitions."""

import os

import pytest
from pyspark.sql import functions as F

from metalstream.functions.partitions import key_partition
from metalstream.operators import topics as T
from metalstream.plans import topics
from metalstream.sources.tables import read_table


def murmur2(data: bytes) -> int:
    low, factor = 0xFFFFFFFF, 0x5BD1E995
    found = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for at in range(0, whole, 4):
        word = int.from_bytes(data[at : at + 4], "little") * factor & low
        found = found * factor & low ^ (word ^ word >> 24) * factor & low
    if rest := data[whole:]:
        found = (found ^ int.from_bytes(rest, "little")) * factor & low
    found = (found ^ found >> 13) * factor & low
    return (found ^ found >> 15) & 0x7FFFFFFF


def test_keys_go_where_producers_send_them(spark):
    keys = [b"foobar", b"21", b"", *[bytes(range(250 - n, 250)) for n in range(1, 40)], "한글".encode(), b"\xff" * 4000]
    frame = spark.createDataFrame([(k,) for k in keys], "key binary").select("key", key_partition(F.col("key"), 8).alias("p"))
    got = {bytes(r.key): r.p for r in frame.collect()}
    assert got == {k: murmur2(k) % 8 for k in keys} and [got[k] for k in keys[:3]] == [6, 4, 1]


def test_odd_topics(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    with pytest.raises(ValueError):
        topics.topic_repartition(spark, root, partitions=0)
    assert topics.topic_repartition(spark, root, topic="no such topic").collect() == []
    assert topics.topic_repartition(spark, root).count() == read_table(spark, root, "topic_records").where("topic = 'chat_payloads'").count()
