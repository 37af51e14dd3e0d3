"""Topic-log and consumer-commit operators.

Records carry ``topic, partition, offset, timestamp, key, value``. Per-partition scans in
offset order go by blocks of offsets or days (``operators.sequences``), so the partition that
a hot key fills is still processed by many tasks. Per-key and per-value statistics are grouped aggregates with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalstream.functions.calendar import utc_date, utc_hour_start
from metalstream.functions.partitions import key_partition
from metalstream.functions.text import line_count, utf8_text
from metalstream.operators.sequences import number_block, sessions, with_previous, with_row_numbers, with_running_max

TP = ["topic", "partition"]

# Offsets per block when a partition is scanned block-wise: offsets are dense, so a block
# holds at most this many records, and the block of an offset is fixed by its value.
OFFSET_BLOCK = 1_000_000


def _offset_block():
    return number_block("offset", OFFSET_BLOCK)


def positions(records: DataFrame) -> DataFrame:
    """Next offset, last record time and record count per partition after a full drain."""
    return records.groupBy(*TP).agg(
        (F.max("offset") + 1).alias("next_offset"),
        F.max_by("timestamp", "offset").alias("last_record_ts"),
        F.count("*").alias("records"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the committed offset of the latest commit (ties by
    larger offset)."""
    return commits.groupBy("group_id", *TP).agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed")
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Lag of every consumer group on every partition.

    Records are counted once per block of offsets. A group's unread records are the counts of
    the blocks after its committed position, plus the single records behind that position in
    its own block; no other record is looked at again.
    """
    rows = records.select(*TP, "offset", _offset_block().alias("block"))
    blocks = rows.groupBy(*TP, "block").agg(F.count("*").alias("n"), F.min("offset").alias("low"), F.max("offset").alias("high"))
    ends = blocks.groupBy(*TP).agg((F.max("high") + 1).alias("end_offset"), F.min("low").alias("start_offset"))
    # Groups and partitions are names, not data: every group gets a row for every partition.
    grid = ends.crossJoin(commits.select("group_id").distinct()).join(latest_commits(commits), ["group_id", *TP], "left")
    own = number_block("committed", OFFSET_BLOCK)
    later = grid.join(blocks.select(*TP, "block", "n"), TP).where(F.col("committed").isNull() | (F.col("block") > own))
    inside = grid.select("group_id", *TP, "committed", own.alias("block")).join(rows, [*TP, "block"]).where("offset >= committed")
    counts = later.select("group_id", *TP, "n").unionByName(inside.groupBy("group_id", *TP).agg(F.count("*").alias("n")))
    unread = counts.groupBy("group_id", *TP).agg(F.sum("n").alias("unread_records"))
    lag = F.when(F.col("committed").isNull(), F.col("end_offset") - F.col("start_offset")).otherwise(F.col("end_offset") - F.col("committed"))
    return grid.join(unread, ["group_id", *TP], "left").select(
        "group_id", *TP, "committed", "end_offset", lag.alias("lag_offsets"),
        F.coalesce("unread_records", F.lit(0)).cast("bigint").alias("unread_records"),
    )


def partition_skew(records: DataFrame) -> DataFrame:
    size = F.coalesce(F.length("key"), F.lit(0)) + F.coalesce(F.length("value"), F.lit(0))
    base = records.groupBy(*TP).agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count_distinct("key").alias("distinct_keys"),
        F.sum(size).cast("bigint").alias("bytes"),
    )
    per_key = records.where(F.col("key").isNotNull()).groupBy(*TP, "key").agg(F.count("*").alias("n"))
    top = per_key.groupBy(*TP).agg(F.max("n").alias("top_n"))
    totals = records.groupBy("topic").agg(F.count("*").alias("topic_records"))
    return (
        base.join(top, TP, "left")
        .join(totals, "topic")
        .select(
            *TP, "records", "null_keys", "distinct_keys", "bytes",
            (F.col("records") / F.col("topic_records")).alias("share"),
            (F.coalesce("top_n", F.lit(0)) / F.col("records")).alias("top_key_share"),
        )
    )


def throughput_windows(records: DataFrame) -> DataFrame:
    return records.groupBy(*TP, utc_hour_start("timestamp").alias("window_start")).agg(
        F.count("*").alias("records"), F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes")
    )


def late_records(records: DataFrame, lateness_seconds: float = 60.0) -> DataFrame:
    """Records whose timestamp is earlier than the largest timestamp of any lower offset
    in the partition by more than ``lateness_seconds``."""
    r = records.select(*TP, "offset", "timestamp")
    scanned = with_running_max(r, TP, ["offset"], "timestamp", _offset_block(), "max_prior_ts", inclusive=False)
    late_us = F.unix_micros("max_prior_ts") - F.unix_micros("timestamp")
    return scanned.where(late_us > F.lit(int(lateness_seconds * 1_000_000))).select(
        *TP, "offset", "timestamp", "max_prior_ts", (late_us / F.lit(1_000_000.0)).alias("late_s")
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("partition").alias("partitions"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("records") >= 2)
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    offs = records.select(*TP, "offset").distinct()
    prev = with_previous(offs, TP, ["offset"], ["offset"], _offset_block())
    return prev.where(F.col("offset") - F.col("prev_offset") > 1).select(
        *TP,
        F.col("prev_offset").alias("before_offset"),
        F.col("offset").alias("after_offset"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def latest_per_key(records: DataFrame) -> DataFrame:
    """Compacted view: newest record per (topic, partition, key); a null value (a
    tombstone) removes the key."""
    newest = F.max_by(F.struct("offset", "timestamp", "value"), "offset")
    return (
        records.where(F.col("key").isNotNull())
        .groupBy(*TP, "key")
        .agg(newest.alias("n"), F.count("*").alias("records"))
        .where(F.col("n.value").isNotNull())
        .select(*TP, "key", "n.offset", "n.timestamp", "n.value", "records")
    )


def drain_history(commits: DataFrame, gap_minutes: float = 10.0) -> DataFrame:
    """Drains of each group: maximal runs of commits at most ``gap_minutes`` apart."""
    c = commits.distinct()
    s = sessions(c, ["group_id"], "committed_at", ["topic", "partition", "committed_offset"], gap_minutes * 60)
    return s.groupBy("group_id", F.col("session_start").alias("drain_start")).agg(
        F.max("committed_at").alias("drain_end"),
        F.count("*").alias("commits"),
        F.count_distinct("topic", "partition").alias("partitions"),
    )


def drain_readings(commits: DataFrame, gap_minutes: float = 10.0) -> DataFrame:
    """``drain_start, topic, partition, offset``: the records that groups read by committing after each,
    once per commit, with the drain they belong to. Repeated rows of the log are one commit."""
    s = sessions(commits.distinct(), ["group_id"], "committed_at", [*TP, "committed_offset"], gap_minutes * 60)
    return s.select(F.col("session_start").alias("drain_start"), *TP, (F.col("committed_offset") - 1).alias("offset"))


def invalid_value_counts(records: DataFrame) -> DataFrame:
    text = utf8_text(F.col("value"))
    valid = text.isNotNull()
    return records.groupBy(*TP).agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("value").isNotNull() & ~valid, 1)).alias("invalid_utf8"),
        F.count(F.when(F.length("value") == 0, 1)).alias("empty_values"),
        F.count(F.when(valid & (F.instr(text, "\n") > 0), 1)).alias("multi_line"),
        F.coalesce(F.sum(F.when(valid, line_count(text))), F.lit(0)).cast("bigint").alias("archived_lines"),
    )


def offset_resets(commits: DataFrame) -> DataFrame:
    keys = ["group_id", *TP]
    order = ["committed_at", "committed_offset"]
    c = commits.select(*keys, *order).distinct()
    prev = with_previous(c, keys, order, ["committed_offset"], utc_date("committed_at"))
    return prev.where(F.col("committed_offset") < F.col("prev_committed_offset")).select(
        *keys,
        "committed_at",
        F.col("prev_committed_offset").alias("from_offset"),
        F.col("committed_offset").alias("to_offset"),
        (F.col("prev_committed_offset") - F.col("committed_offset")).alias("rewound"),
    )


def heavy_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of all keyed records, with their counts.

    Counts are exact: a grouped count combines map-side, so each task ships one row per
    distinct key it saw and the hottest key costs no more than any other."""
    keyed = records.where(F.col("key").isNotNull()).select("key")
    n = keyed.count()
    counts = keyed.groupBy("key").agg(F.count("*").alias("est_records"))
    return counts.where(F.col("est_records") >= F.lit(share * n))


def approx_distinct_values(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    return records.groupBy(*TP).agg(F.count("*").alias("records"), F.approx_count_distinct("value", rsd).alias("distinct_values"))


def resume_positions(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Where ``group`` resumes each partition: its latest committed offset, or the
    partition's smallest offset when it never committed there."""
    starts = records.groupBy(*TP).agg(F.min("offset").alias("start_offset"))
    last = latest_commits(commits.where(F.col("group_id") == group)).drop("group_id")
    return starts.join(last, TP, "left").select(*TP, F.coalesce("committed", "start_offset").alias("position"))


def records_to_archive(records: DataFrame, commits: DataFrame, group: str = "archiver") -> DataFrame:
    pos = resume_positions(records, commits, group)
    return (
        records.join(pos, TP)
        .where(F.col("offset") >= F.col("position"))
        .select(*TP, "offset", "timestamp", utf8_text(F.col("value")).alias("text"))
    )


def repartitioned(records: DataFrame, partitions: int) -> DataFrame:
    """``records`` with ``new_partition``, which a producer would choose for the key among ``partitions``,
    and ``new_offset``, gapless in the order of old offsets. Records without a key stay by their old
    partition's number."""
    if partitions < 1:
        raise ValueError("a topic has at least one partition")
    chosen = F.coalesce(key_partition(F.col("key"), partitions), F.pmod("partition", F.lit(partitions))).cast("int")
    return with_row_numbers(records.withColumn("new_partition", chosen), ["new_partition"], ["offset", "partition"], "new_offset")


def moved_positions(moved: DataFrame, commits: DataFrame) -> DataFrame:
    """``group_id, topic, partition, start_offset``: where each group goes on in the new partitions of
    ``moved``: at its first unread record, or at the end if it has read all.

    A group without a commit has read nothing. Partitions without records have no row. There is one row per group and partition, so what is
    joined with the records is small."""
    new = ["topic", "new_partition"]
    last = latest_commits(commits)
    grid = moved.select(*TP).distinct().crossJoin(commits.select("group_id").distinct())  # names, not data
    read = grid.join(last, ["group_id", *TP], "left")
    unread = F.min(F.when(F.col("committed").isNull() | (F.col("offset") >= F.col("committed")), F.col("new_offset")))
    starts = moved.select(*TP, "offset", "new_partition", "new_offset").join(read, TP).groupBy("group_id", *new)
    starts = starts.agg(F.coalesce(unread, F.max("new_offset") + 1).alias("start_offset"))
    return starts.withColumnRenamed("new_partition", "partition")
