
from pyspark.sql import functions as F

from metalstream.operators import topics as T
from metalstream.sources.topic import KafkaTopic, ParquetTopic


def test_heavy_keys_exact(spark):
    rows = [(b"hot",)] * 300 + [(b"warm",)] * 20 + [(b"cool",)] * 13 + [(bytes([i % 250, i // 250]),) for i in range(1000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "key binary").withColumn("value", F.col("key"))
    got = {bytes(r.key): r.est_records for r in T.heavy_keys(df, 0.01).collect()}
    assert got == {b"hot": 300, b"warm": 20}  # 1% of 1333 keyed records is 13.33


def test_approx_distinct_within_five_percent(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    exact = {(r.topic, r.partition): r.n for r in recs.groupBy("topic", "partition").agg(F.count_distinct("value").alias("n")).collect()}
    for r in T.approx_distinct_values(recs).collect():
        assert abs(r.distinct_values - exact[(r.topic, r.partition)]) <= 0.05 * exact[(r.topic, r.partition)]


def test_resume_never_skips_or_repeats(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    commits = spark.read.parquet(f"{sf001}/consumer_commits.parquet")
    pos = {(r.topic, r.partition): r.position for r in T.resume_positions(recs, commits, "archiver").collect()}
    got = {(r.topic, r.partition, r.offset) for r in T.records_to_archive(recs, commits).collect()}
    want = {(r.topic, r.partition, r.offset) for r in recs.collect() if r.offset >= pos[(r.topic, r.partition)]}
    assert got == want


def test_a_batch_published_again_replaces_its_records(spark, scratch):
    topic = ParquetTopic(spark, f"{scratch}/topic")
    payloads = spark.createDataFrame([(i, f"p{i % 5}".encode()) for i in range(40)], "message_id long, key binary").withColumn("value", F.col("key"))
    for batch_id in (0, 1, 1):
        topic.append(payloads, batch_id)
    assert sorted(bytes(r.key) for r in topic.read().collect()) == sorted(2 * [f"p{i % 5}".encode() for i in range(40)])
    kafka = KafkaTopic(spark, "payloads", {"kafka.bootstrap.servers": "broker:9092"})  # made-up address
    assert kafka.source_options() == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "payloads", "startingOffsets": "earliest"}


def test_resumed_drain_commits_after_archiving(spark, sf001, scratch):
    from metalstream.streaming.archive import drain_from_commits

    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    commits = spark.read.parquet(f"{sf001}/consumer_commits.parquet")
    pending = T.records_to_archive(recs, commits, "archiver")
    out = drain_from_commits(spark, pending, f"{scratch}/archive", f"{scratch}/commits", "archiver", "20240101T000000Z")
    valid = pending.where(F.col("text").isNotNull())
    assert out["records"] == pending.count()
    assert out["lines"] == valid.select(F.explode(F.split("text", "\n", -1))).count()
    new_commits = spark.read.parquet(f"{scratch}/commits")
    # after committing, nothing is left to archive
    again = T.records_to_archive(recs, commits.unionByName(new_commits), "archiver")
    assert again.count() == 0


def test_results_do_not_depend_on_the_block_size(spark, sf001, monkeypatch):
    recs, commits = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("topic_records", "consumer_commits"))
    jobs = [lambda: T.late_records(recs), lambda: T.offset_gaps(recs), lambda: T.consumer_lag(recs, commits)]
    one_block = [sorted(map(str, job().collect())) for job in jobs]
    monkeypatch.setattr(T, "OFFSET_BLOCK", 97)
    assert [sorted(map(str, job().collect())) for job in jobs] == one_block
