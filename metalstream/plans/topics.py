"""Topic-log and consumer-group jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.operators import topics as T
from metalstream.session import job_folder, run_folder
from metalstream.sources.tables import read_or_empty, read_table
from metalstream.sources.versioned import VersionedTable
from metalstream.streaming.archive import drain_from_commits

CONSUMER_POSITIONS_SQL = """
SELECT topic, partition, max("offset") + 1 AS next_offset, arg_max_null("timestamp", "offset") AS last_record_ts,
       count(*) AS records
FROM topic_records GROUP BY 1, 2
"""

CONSUMER_LAG_SQL = """
WITH g AS (SELECT DISTINCT group_id FROM consumer_commits),
p AS (SELECT topic, partition, max("offset") + 1 AS end_offset, min("offset") AS start_offset FROM topic_records GROUP BY 1, 2),
c AS (SELECT group_id, topic, partition, arg_max_null(committed_offset, (committed_at, committed_offset)) AS committed
      FROM consumer_commits GROUP BY 1, 2, 3),
grid AS (SELECT g.group_id, p.*, c.committed FROM g CROSS JOIN p
         LEFT JOIN c ON c.group_id = g.group_id AND c.topic = p.topic AND c.partition = p.partition)
SELECT group_id, topic, partition, committed, end_offset,
       CASE WHEN committed IS NULL THEN end_offset - start_offset ELSE end_offset - committed END AS lag_offsets,
       (SELECT count(*) FROM topic_records r WHERE r.topic = grid.topic AND r.partition = grid.partition
          AND (grid.committed IS NULL OR r."offset" >= grid.committed)) AS unread_records
FROM grid
"""

PARTITION_SKEW_SQL = """
WITH k AS (SELECT topic, partition, key, count(*) AS n FROM topic_records WHERE key IS NOT NULL GROUP BY 1, 2, 3),
top AS (SELECT topic, partition, max(n) AS top_n FROM k GROUP BY 1, 2),
b AS (SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
             count(DISTINCT key) AS distinct_keys,
             sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS bytes
      FROM topic_records GROUP BY 1, 2)
SELECT b.topic, b.partition, records, null_keys, distinct_keys, CAST(bytes AS BIGINT) AS bytes,
       records / sum(records) OVER (PARTITION BY b.topic) AS share, coalesce(top_n, 0) / records AS top_key_share
FROM b LEFT JOIN top USING (topic, partition)
"""

TOPIC_THROUGHPUT_WINDOWS_SQL = """
SELECT topic, partition, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes
FROM topic_records GROUP BY 1, 2, 3
"""

LATE_RECORDS_SQL = """
WITH m AS (SELECT topic, partition, "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
           FROM topic_records)
SELECT topic, partition, "offset", "timestamp", max_prior_ts,
       (epoch_us(max_prior_ts) - epoch_us("timestamp")) / 1e6 AS late_s
FROM m WHERE epoch_us(max_prior_ts) - epoch_us("timestamp") > 60000000
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT value, count(*) AS records, count(DISTINCT partition) AS partitions, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts
FROM topic_records WHERE value IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM d)
SELECT topic, partition, prev AS before_offset, "offset" AS after_offset, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

LATEST_RECORD_PER_KEY_SQL = """
WITH k AS (SELECT topic, partition, key, max("offset") AS "offset", count(*) AS records
           FROM topic_records WHERE key IS NOT NULL GROUP BY 1, 2, 3)
SELECT k.topic, k.partition, k.key, k."offset", r."timestamp", r.value, k.records
FROM k JOIN topic_records r ON r.topic = k.topic AND r.partition = k.partition AND r."offset" = k."offset"
WHERE r.value IS NOT NULL
"""

DRAIN_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
l AS (SELECT *, lag(committed_at) OVER (PARTITION BY group_id ORDER BY committed_at, topic, partition, committed_offset) AS prev
      FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR committed_at - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY group_id ORDER BY committed_at, topic, partition, committed_offset
                     ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT group_id, min(committed_at) AS drain_start, max(committed_at) AS drain_end, count(*) AS commits,
       count(DISTINCT (topic, partition)) AS partitions
FROM s GROUP BY group_id, sid
"""

INVALID_VALUE_COUNTS_SQL = """
WITH t AS (SELECT topic, partition, value, TRY(decode(value)) AS txt FROM topic_records)
SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND txt IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE txt IS NOT NULL AND strpos(txt, chr(10)) > 0) AS multi_line,
       coalesce(sum(CASE WHEN txt IS NOT NULL THEN len(string_split(txt, chr(10))) END), 0) AS archived_lines
FROM t GROUP BY 1, 2
"""

OFFSET_RESET_EVENTS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, partition, committed_at, committed_offset FROM consumer_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                            ORDER BY committed_at, committed_offset) AS prev FROM c)
SELECT group_id, topic, partition, committed_at, prev AS from_offset, committed_offset AS to_offset,
       prev - committed_offset AS rewound
FROM l WHERE committed_offset < prev
"""

APPROX_HEAVY_PAYLOADS_SQL = """
WITH k AS (SELECT key, count(*) AS n FROM topic_records WHERE key IS NOT NULL GROUP BY 1)
SELECT key, n AS est_records FROM k WHERE n >= 0.01 * (SELECT sum(n) FROM k)
"""

ARCHIVE_DRAIN_RESUME_SQL = """
WITH s AS (SELECT topic, partition, min("offset") AS start_offset FROM topic_records GROUP BY 1, 2),
c AS (SELECT topic, partition, arg_max_null(committed_offset, (committed_at, committed_offset)) AS committed
      FROM consumer_commits WHERE group_id = 'archiver' GROUP BY 1, 2),
p AS (SELECT s.topic, s.partition, coalesce(c.committed, s.start_offset) AS position
      FROM s LEFT JOIN c USING (topic, partition))
SELECT r.topic, r.partition, r."offset", r."timestamp", TRY(decode(r.value)) AS text
FROM topic_records r JOIN p USING (topic, partition) WHERE r."offset" >= p.position
"""


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumer_commits")


def consumer_positions(spark: SparkSession, root: str) -> DataFrame:
    """Next offset and last record time per partition after a full drain."""
    return T.positions(_records(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each consumer group is behind each partition's end."""
    return T.consumer_lag(_records(spark, root), _commits(spark, root))


def partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Records, bytes, keys and hot-key share per partition."""
    return T.partition_skew(_records(spark, root))


def topic_throughput_windows(spark: SparkSession, root: str) -> DataFrame:
    """Records and value bytes per partition and UTC hour of record time."""
    return T.throughput_windows(_records(spark, root))


def late_records(spark: SparkSession, root: str, lateness_seconds: float = 60.0) -> DataFrame:
    """Records stamped earlier than lower-offset records of their partition."""
    return T.late_records(_records(spark, root), lateness_seconds)


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Values published more than once."""
    return T.duplicate_payloads(_records(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each partition's offsets."""
    return T.offset_gaps(_records(spark, root))


def latest_record_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Compacted topic: newest record per key, tombstones applied."""
    return T.latest_per_key(_records(spark, root))


def drain_history(spark: SparkSession, root: str, gap_minutes: float = 10.0) -> DataFrame:
    """Past drains reconstructed from each group's commit log."""
    return T.drain_history(_commits(spark, root), gap_minutes)


def invalid_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Null, invalid, empty and multi-line values and archive line counts per partition."""
    return T.invalid_value_counts(_records(spark, root))


def offset_reset_events(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group backwards."""
    return T.offset_resets(_commits(spark, root))


def approx_heavy_payloads(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of keyed records."""
    return T.heavy_keys(_records(spark, root), share)


def approx_distinct_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Records and approximate distinct values per partition."""
    return T.approx_distinct_values(_records(spark, root))


def archive_drain_resume(spark: SparkSession, root: str, group: str = "archiver", into: str | None = None) -> DataFrame:
    """Resume ``group`` from its last committed positions, in the table or by an earlier drain
    into ``into``: list the records the drain archives, archive them in ``into`` and commit the
    new positions after the lines are written. Returns the listed records."""
    folder = job_folder(spark, "archive_drain_resume", into)
    commits = _commits(spark, root)
    commits = commits.unionByName(read_or_empty(spark.read.parquet, f"{folder}/commits", commits.schema))
    staged = run_folder(spark, "pending_records")
    T.records_to_archive(_records(spark, root), commits, group).write.parquet(staged)
    listed = spark.read.parquet(staged)
    drain_from_commits(spark, listed, f"{folder}/archive", f"{folder}/commits", group)
    return listed


def topic_repartition(spark: SparkSession, root: str, topic: str = "chat_payloads", partitions: int = 8, into: str | None = None) -> DataFrame:
    """Move ``topic`` to another number of partitions and return each record's old and new place.

    In ``into``, table ``topic_records`` gets the moved records, with the place each came from, and then
    ``group_positions`` the offset from which each consumer group goes on."""
    into = job_folder(spark, "topic_repartition", into)
    moved = T.repartitioned(_records(spark, root).where(F.col("topic") == topic), partitions)
    target = VersionedTable(spark, f"{into}/topic_records")
    target.write(moved.select(
        "topic", F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"), "timestamp", "key", "value",
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
    ))
    places = target.read().select(
        "topic", F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"),
    )
    VersionedTable(spark, f"{into}/group_positions").write(T.moved_positions(places, _commits(spark, root)))
    return places.drop("topic")
