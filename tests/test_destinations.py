"""Jobs that write, run twice on one destination folder."""

import os

import pytest
from pyspark.sql import functions as F

from metalstream.plans import feed, messages, reports, streams, topics
from metalstream.sources.tables import read_table
from metalstream.sources.topic import ParquetTopic
from metalstream.sources.warehouse import JdbcWarehouse
from metalstream.streaming import archive


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_merging_again_changes_nothing(spark, root, scratch):
    first = sorted(feed.price_upsert_latest(spark, root, into=f"{scratch}/prices").collect())
    assert first and sorted(feed.price_upsert_latest(spark, root, into=f"{scratch}/prices").collect()) == first


def test_published_payloads_stay_and_can_be_archived(spark, root, scratch):
    payloads = messages.topic_publish(spark, root, into=scratch)
    n = payloads.count()
    messages.topic_publish(spark, root, into=scratch)
    records = read_table(spark, scratch, "topic_records")
    assert records.count() == records.select("partition", "offset").distinct().count() == 2 * n > 0
    assert records.groupBy("partition").agg((F.max("offset") + 1 - F.count("*")).alias("gaps")).where("gaps <> 0").count() == 0
    assert records.groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0
    messages.topic_publish(spark, root, into=scratch, batch_id=1)
    assert ParquetTopic(spark, f"{scratch}/topic_records.parquet").read().count() == 2 * n
    lines = payloads.select(F.explode(F.split("payload", "\n", -1))).count()
    assert streams.topic_archive_drain(spark, scratch, into=f"{scratch}/archive").count() == 2 * lines


@pytest.mark.parametrize("name", ["feed_response_stream", "message_route_stream", "route_counts_hourly_stream",
                                  "streaming_yearly_max", "topic_archive_drain", "topic_archive_stream"])
def test_streams_add_only_what_is_new(spark, root, scratch, name):
    runs = [sorted(map(str, getattr(streams, name)(spark, root, into=scratch).collect())) for _ in range(2)]
    assert runs[0] and runs[0] == runs[1]


def test_a_resumed_drain_leaves_nothing_for_the_next(spark, root, scratch):
    assert topics.archive_drain_resume(spark, root, into=scratch).count() > 0
    assert topics.archive_drain_resume(spark, root, into=scratch).count() == 0


def test_fetched_responses_can_be_ingested(spark, root, scratch):
    def answer(url, timeout):  # a made-up price for any day
        day = url.split("start_date=")[1][:8]
        return 200, f'{{"dataset": {{"data": [["{day[:4]}-{day[4:6]}-{day[6:]}", 20.5, 21]]}}}}'

    fetched = feed.feed_fetch(spark, root, fetcher=answer, into=scratch)
    assert feed.price_feed_ingest(spark, scratch).count() == fetched.count() > 0


def test_a_drain_that_fails_to_commit_is_repeated_in_place(spark, root, scratch, monkeypatch):
    def fail(*_):
        raise OSError("lost before committing")

    with monkeypatch.context() as m:
        m.setattr(archive.F, "current_timestamp", fail)
        with pytest.raises(OSError):
            topics.archive_drain_resume(spark, root, into=scratch)
    once = spark.read.text(f"{scratch}/archive").count()
    assert topics.archive_drain_resume(spark, root, into=scratch).count() > 0
    assert spark.read.text(f"{scratch}/archive").count() == once > 0


@pytest.mark.parametrize("name", ["price_feed_ingest", "feed_request_calendar", "feed_rejects", "price_feed_catchup", "daily_feed_run",
                                  "feed_fetch", "feed_coverage_monthly", "ingest_to_report", "price_upsert_latest"])
def test_feed_jobs_on_an_empty_feed(spark, root, scratch, name):
    read_table(spark, root, "feed_responses").limit(0).write.parquet(f"{scratch}/feed_responses.parquet")
    read_table(spark, root, "metals").write.parquet(f"{scratch}/metals.parquet")
    assert getattr(feed, name)(spark, scratch).collect() == []


def test_reports_read_a_warehouse_in_parallel(spark, root):
    warehouse = JdbcWarehouse(spark, "jdbc:example:prices", {"user": "reader"})  # made up
    assert "partitionColumn" not in warehouse.read_options("gold_prices", "date", None, None)
    options = warehouse.read_options("gold_prices", "date", "1990-01-01", "2026-12-31")
    assert options["numPartitions"] == "8" and options["user"] == "reader" and options["upperBound"] == "2026-12-31"
    warehouse.read = lambda table, column: read_table(spark, root, table)
    assert reports.gold_yearly_max(spark, "nowhere", warehouse).collect() == reports.gold_yearly_max(spark, root).collect()
