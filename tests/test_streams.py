"""Restart behaviour of the streaming jobs: input arrives in several files, the job runs,
stops, more files arrive, the job resumes on the same checkpoint."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.operators import feed as OF
from metalstream.operators import messages as M
from metalstream.sources.topic import ParquetTopic
from metalstream.streaming import archive as A
from metalstream.streaming import feeds as SF
from metalstream.streaming import messages as SM

RECORDS = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, in ``order``, into ``folder``; returns file globs."""
    w = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        w.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*/*.parquet")


def test_feed_stream_resumes_without_loss_or_repeats(spark, sf001, scratch):
    responses = spark.read.parquet(f"{sf001}/feed_responses.parquet")
    _split(responses, f"{scratch}/in", 4, "response_id")
    layout = SF.FeedStreamLayout(f"{scratch}/out")
    # first run sees parts 1-2 only
    staging = f"{scratch}/in_first"
    for i in (1, 2):
        spark.read.parquet(f"{scratch}/in/part{i}").write.parquet(f"{staging}/part{i}")
    SF.ingest_stream(_stream(spark, staging, responses.schema), layout)
    first = SF.accepted_so_far(spark, layout).count()
    for i in (3, 4):
        spark.read.parquet(f"{scratch}/in/part{i}").write.parquet(f"{staging}/part{i}")
    SF.ingest_stream(_stream(spark, staging, responses.schema), layout)
    got = sorted(tuple(r) for r in SF.accepted_so_far(spark, layout).collect())
    want = sorted(tuple(r) for r in OF.accepted_rows(OF.feed_outcomes(responses)).collect())
    assert 0 < first < len(want)
    assert got == want
    gold = spark.read.parquet(layout.table("gold_prices"))
    assert gold.count() == sum(1 for r in want if r[1] == "GOLD")


def test_route_stream_writes_each_message_once(spark, sf001, scratch):
    chat = spark.read.parquet(f"{sf001}/chat_messages.parquet")
    doubled = chat.unionByName(chat.where(F.col("message_id") % 3 == 0))
    _split(doubled, f"{scratch}/in", 3, "received_at")
    layout = SM.StreamLayout(f"{scratch}/out")
    topic = ParquetTopic(spark, f"{scratch}/topic")
    tries = []

    def publish(payloads, batch_id):
        topic.append(payloads, batch_id)
        tries.append(batch_id)
        if len(tries) == 2:
            raise OSError("lost after publishing")  # before the batch is marked as published

    with pytest.raises(StreamingQueryException):
        SM.route_stream(_stream(spark, f"{scratch}/in", chat.schema), layout, publish=publish)
    SM.route_stream(_stream(spark, f"{scratch}/in", chat.schema), layout, publish=publish)
    SM.route_stream(_stream(spark, f"{scratch}/in", chat.schema), layout, publish=publish)
    got = sorted(tuple(r) for r in SM.routes_so_far(spark, layout).collect())
    want = sorted(tuple(r) for r in M.message_routes(chat).collect())
    assert got == want
    pub = spark.read.parquet(layout.table("outbox"))
    assert pub.count() == sum(1 for r in want if r[-1] == "publish")
    assert topic.read().count() == pub.count()


def test_drains_share_a_checkpoint(spark, scratch):
    src = f"{scratch}/topic"
    t = dt.datetime(2024, 1, 1)

    def add(name, recs):
        spark.createDataFrame(recs, RECORDS).coalesce(1).write.parquet(f"{src}/{name}")

    layout = A.ArchiveLayout(f"{scratch}/archive")

    def drain(stamp):
        A.archive_topic(spark.readStream.schema(RECORDS).parquet(f"{src}/*/*.parquet"), layout, stamp=stamp)

    # Invented records, including a multi-line value, an empty value, invalid UTF-8 and a tombstone.
    add("a", [("t", 0, 0, t, b"a", b"a"), ("t", 0, 1, t, b"a", b"a"), ("t", 1, 0, t, b"x", b"x\ny"), ("t", 2, 0, t, b"", b"")])
    drain("20240101T030000Z")
    lines1 = sorted(r.line for r in A.read_archive(spark, layout).collect())
    assert lines1 == sorted(["a", "a", "x", "y", ""])
    files_before = len(spark.read.text(layout.lines).inputFiles())
    drain("20240101T040000Z")  # nothing new: no new files
    assert len(spark.read.text(layout.lines).inputFiles()) == files_before
    add("b", [("t", 1, 1, t, "금".encode(), "금".encode())])
    drain("20240101T050000Z")
    by_drain = {(r.line, r.drain_ts) for r in A.read_archive(spark, layout).collect()}
    assert ("금", "20240101T050000Z") in by_drain
    add("c", [("t", 3, 0, t, None, b"\xff"), ("t", 3, 1, t, None, None)])
    drain("20240101T060000Z")
    assert A.read_archive(spark, layout).count() == 6
    pos = {(r.partition): r.next_offset for r in A.committed_positions(spark, layout).collect()}
    assert pos == {0: 2, 1: 2, 2: 1, 3: 2}
    counts = A.archived_value_counts(spark, layout).first()
    assert (counts.null_values, counts.invalid_values) == (1, 1)


def test_integrity_finds_missing_and_extra_lines(spark):
    from metalstream.streaming.archive import archive_integrity

    t = dt.datetime(2024, 1, 1)
    # made-up records: a two-line value, a repeated value, an invalid one and a tombstone
    recs = spark.createDataFrame(
        [("t", 0, 0, t, None, b"a\nb"), ("t", 0, 1, t, None, b"a"), ("t", 0, 2, t, None, b"\xff"), ("t", 0, 3, t, None, None)],
        RECORDS,
    )
    archived = spark.createDataFrame([("a",), ("b",), ("zzz",)], "line string")
    r = archive_integrity(recs, archived).first()
    assert (r.expected_lines, r.archived_lines, r.missing_lines, r.extra_lines) == (3, 3, 1, 1)


def test_drain_of_carriage_returns_an_empty_topic_and_a_repeated_batch(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    recs = spark.createDataFrame([("t", 0, 0, t, None, b"a\rb\nc\r")], RECORDS)  # made-up value
    layout = A.ArchiveLayout(f"{scratch}/archive")
    assert A.read_archive(spark, layout).collect() == [] and A.archived_value_counts(spark, layout).first().records == 0
    write = A._archive_batch(layout, "20240101T000000Z")
    write(recs, 0)
    A._archive_batch(layout, "20240101T000009Z")(recs, 0)  # the next drain repeats what a crash left unfinished
    assert sorted(r.line for r in A.read_archive(spark, layout).collect()) == ["a\rb", "c\r"]


def test_archiving_does_not_read_keys(spark, scratch, capsys):
    t = dt.datetime(2024, 1, 1)
    recs = [("t", 0, 0, t, b"k", b"x\ny"), ("t", 0, 1, t, None, b"x"), ("t", 1, 0, t, b"k", None)]  # made-up records
    spark.createDataFrame(recs, RECORDS).write.parquet(f"{scratch}/topic")
    layout = A.ArchiveLayout(f"{scratch}/archive")
    query = A.archive_topic(spark.readStream.schema(RECORDS).parquet(f"{scratch}/topic"), layout)
    query.explain()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in capsys.readouterr().out
    assert sorted(r.line for r in A.read_archive(spark, layout).collect()) == ["x", "x", "y"]


def test_a_batch_is_summed_up_in_one_pass(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    # made-up records: repeated offsets, missing places, an invalid value and tombstones
    recs = [("t", 0, i, t + dt.timedelta(minutes=i), None, b"a\nb") for i in (4, 2, 2)]
    recs += [("t", None, 9, t, None, None), (None, 1, 3, t, None, b"\xff"), ("t", 1, None, t, None, None)]
    layout = A.ArchiveLayout(f"{scratch}/archive")
    spark.sparkContext.setJobGroup(scratch, "one archived batch")
    A._archive_batch(layout, None)(spark.createDataFrame(spark.sparkContext.parallelize(recs, 13), RECORDS), 0)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds}
    passes = [s for s in stages if tracker.getStageInfo(s).numCompletedTasks == 13]
    assert len(passes) == 3  # the records are kept, summed up and written as lines
    assert tuple(A.archived_value_counts(spark, layout).first()) == (6, 2, 1)
    ends = {(r.topic, r.partition): (r.next_offset, r.last_record_ts) for r in A.committed_positions(spark, layout).collect()}
    assert ends == {("t", 0): (5, t + dt.timedelta(minutes=4)), ("t", None): (10, t), (None, 1): (4, t), ("t", 1): (None, None)}
    assert sorted(r.line for r in A.read_archive(spark, layout).collect()) == 3 * ["a"] + 3 * ["b"]


def test_drains_in_the_same_second_keep_their_lines(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    for offset in (0, 1):
        pending = spark.createDataFrame([("t", 0, offset, t, f"line {offset}")], "topic string, partition int, offset long, timestamp timestamp, text string")
        counts = A.drain_from_commits(spark, pending, f"{scratch}/lines", f"{scratch}/commits", "g", "20240101T000000Z")
        assert counts == {"records": 1, "skipped_values": 0, "lines": 1}
    assert spark.read.text(f"{scratch}/lines").count() == 2
