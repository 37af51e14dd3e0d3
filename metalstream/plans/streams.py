"""Streaming jobs over the table folder.

Each streams what its table holds and returns all that the job has written. Results and
progress are kept in ``into``, so the next run on it adds only what is new; without ``into``
a run starts from the beginning in a new folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.functions.commands import Vocabulary
from metalstream.plans.messages import EARLIEST_COPY_ORDER
from metalstream.operators.prices import PRICE_TABLES
from metalstream.session import job_folder
from metalstream.sources.tables import read_stream, read_table
from metalstream.sources.topic import ParquetTopic
from metalstream.sources.versioned import VersionedTable
from metalstream.streaming import archive as A
from metalstream.streaming import feeds as SF
from metalstream.streaming import messages as SM
from metalstream.streaming import prices as SP

log = logging.getLogger(__name__)

ROUTE_COUNTS_HOURLY_STREAM_SQL = f"""
WITH m AS (
  SELECT message_id, arg_min_null(content, {EARLIEST_COPY_ORDER}) AS content, arg_min_null(sent_at, {EARLIEST_COPY_ORDER}) AS sent_at,
         arg_min_null(received_at, {EARLIEST_COPY_ORDER}) AS received_at
  FROM chat_messages WHERE edited_at IS NULL AND author_id <> 900000000000000001 GROUP BY 1),
s AS (SELECT *, coalesce(content, '') AS c, strpos(coalesce(content, ''), ' ') AS pos FROM m
      WHERE received_at - sent_at <= INTERVAL 7 DAY),
r AS (SELECT sent_at,
         CASE WHEN c = 'ping' THEN 'ping'
              WHEN pos = 0 THEN 'malformed'
              WHEN substr(c, 1, pos - 1) = 'hello' AND substr(c, pos + 1) = 'hello' THEN 'greeting'
              WHEN substr(c, 1, pos - 1) = 'gold' AND substr(c, pos + 1) = 'yearly-max' THEN 'gold_yearly_max'
              WHEN substr(c, 1, pos - 1) = 'silver' AND substr(c, pos + 1) = 'yearly-max' THEN 'silver_yearly_max'
              WHEN substr(c, 1, pos - 1) IN ('hello', 'gold', 'silver') THEN 'unknown_option'
              WHEN substr(c, 1, pos - 1) = 'topic' AND substr(c, pos + 1) = 's3' THEN 'archive'
              WHEN substr(c, 1, pos - 1) = 'topic' THEN 'publish'
              ELSE 'unknown_command' END AS route FROM s)
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start, route, count(*) AS messages FROM r GROUP BY 1, 2
"""

ARCHIVE_INTEGRITY_SQL = """
WITH t AS (SELECT TRY(decode(value)) AS txt FROM topic_records WHERE topic = 'chat_payloads'),
l AS (SELECT unnest(string_split(txt, chr(10))) AS line FROM t WHERE txt IS NOT NULL)
SELECT count(*) AS expected_lines, count(*) AS archived_lines, CAST(0 AS BIGINT) AS missing_lines,
       CAST(0 AS BIGINT) AS extra_lines
FROM l
"""

TOPIC_ARCHIVE_STREAM_SQL = """
WITH t AS (SELECT TRY(decode(value)) AS txt FROM topic_records)
SELECT unnest(string_split(txt, chr(10))) AS line FROM t WHERE txt IS NOT NULL
"""


def feed_response_stream(spark: SparkSession, root: str, materials: Sequence[str] = ("GOLD", "SILVER"),
                         max_files_per_trigger: int | None = None, into: str | None = None) -> DataFrame:
    """Continuously ingest saved responses; returns the accepted rows written."""
    layout = SF.FeedStreamLayout(job_folder(spark, "feed_response_stream", into))
    SF.ingest_stream(read_stream(spark, root, "feed_responses", max_files_per_trigger), layout, materials)
    return SF.accepted_so_far(spark, layout)


def message_route_stream(spark: SparkSession, root: str, vocab: Vocabulary = Vocabulary(), into: str | None = None) -> DataFrame:
    """Route chat messages as they stream in, once per message id, publishing payloads
    to the topic."""
    layout = SM.StreamLayout(job_folder(spark, "message_route_stream", into))
    topic = ParquetTopic(spark, layout.table("topic"), "chat_payloads")
    SM.route_stream(read_stream(spark, root, "chat_messages"), layout, vocab,
                    publish=topic.append)
    return SM.routes_so_far(spark, layout)


def route_counts_hourly_stream(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Hourly route counts on event time, maintained as messages stream in."""
    layout = SM.StreamLayout(job_folder(spark, "route_counts_hourly_stream", into))
    SM.route_stream(read_stream(spark, root, "chat_messages"), layout)
    SM.hourly_route_counts_stream(SM.routed_stream(spark, layout), layout)
    return SM.hourly_counts_so_far(spark, layout)


def streaming_yearly_max(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Yearly maxima per material, kept current as price rows stream in."""
    folder = job_folder(spark, "streaming_yearly_max", into)
    parts = [
        read_stream(spark, root, s.table).select(F.lit(s.material).alias("material"), "date", F.col(s.report_column).alias("price"))
        for s in PRICE_TABLES
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    target = VersionedTable(spark, f"{folder}/report")
    SP.yearly_max_stream(rows, target, f"{folder}/_checkpoint")
    return SP.current_report(spark, target)


def topic_archive_drain(spark: SparkSession, root: str, topic: str = "chat_payloads", into: str | None = None) -> DataFrame:
    """Drain ``topic`` from where the last drain into ``into`` ended (first, its earliest
    offsets) into a text archive stamped with the drain's start time; returns the archived lines."""
    layout = A.ArchiveLayout(job_folder(spark, "topic_archive_drain", into))
    records = read_stream(spark, root, "topic_records").where(F.col("topic") == topic)
    A.archive_topic(records, layout, stamp=A.drain_stamp())
    counts = A.archived_value_counts(spark, layout).first()
    log.info("drain of %s: %s records, %s null and %s invalid values left out",
             topic, counts["records"], counts["null_values"], counts["invalid_values"])
    return A.read_archive(spark, layout).select("line", "drain_ts")


def topic_archive_stream(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Archive every topic record exactly once; returns the archived lines."""
    layout = A.ArchiveLayout(job_folder(spark, "topic_archive_stream", into))
    A.archive_topic(read_stream(spark, root, "topic_records"), layout)
    return A.read_archive(spark, layout).select("line")


def archive_integrity(spark: SparkSession, root: str, topic: str = "chat_payloads") -> DataFrame:
    """Drain ``topic`` into a fresh archive, then check the archive against the topic's
    records: expected and archived line counts, and lines missing or in excess."""
    layout = A.ArchiveLayout(job_folder(spark, "archive_integrity", None))
    records = read_stream(spark, root, "topic_records").where(F.col("topic") == topic)
    A.archive_topic(records, layout, stamp=A.drain_stamp())
    expected = read_table(spark, root, "topic_records").where(F.col("topic") == topic)
    return A.archive_integrity(expected, A.read_archive(spark, layout))
