"""Archiving the payload topic to text, on request (drains) or continuously.

Each micro-batch decodes record values as UTF-8, drops null and invalid values (counted,
not silently), splits values into lines at every newline, and writes the lines as text
into a batch folder; after the lines are written it records the next position of every
partition it read and its value counts. A batch that fails is replayed from the
checkpoint and overwrites its own folder, so no record is lost or archived twice.

A drain is a run with an available-now trigger: it stops at the input present when it
started, and every line it writes sits under ``drain_ts=<start time>``. A later drain on
the same checkpoint reads only newer records; a drain with nothing new writes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from metalstream.functions.text import line_count, lines, utf8_text
from metalstream.sources.tables import read_or_empty
from metalstream.streaming.runner import batch_path, run_available


@dataclass(frozen=True)
class ArchiveLayout:
    """Folders of one archive: lines, committed positions, value counts, checkpoint."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def positions(self) -> str:
        return f"{self.root}/positions"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def stamps(self) -> str:
        return f"{self.root}/stamps"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def drain_stamp(now: dt.datetime | None = None) -> str:
    """UTC start time of a drain written yyyyMMdd'T'HHmmss'Z' (no colons, so it is safe in
    any file system path)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def archive_lines(records: DataFrame, *columns: str) -> DataFrame:
    """``line``, and the record's ``columns``: one row per line of each valid value, repeats kept."""
    text = utf8_text(F.col("value"))
    return records.where(text.isNotNull()).select(*columns, F.explode(lines(text)).alias("line"))


def value_counts(records: DataFrame | GroupedData, *others: Column) -> DataFrame:
    """``records, null_values, invalid_values``, and the ``others`` aggregated in the same pass."""
    text = utf8_text(F.col("value"))
    return records.agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("value").isNotNull() & text.isNull(), 1)).alias("invalid_values"),
        *others,
    )


def total_counts(counts: DataFrame) -> DataFrame:
    """The sums of ``value_counts`` rows; zeros if there are none."""
    return counts.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(x) for x in ("records", "null_values", "invalid_values")])


def _saved_stamp(spark: SparkSession, path: str, stamp: str) -> str:
    """The stamp saved at ``path`` when these lines were first tried, else ``stamp``, which is saved.
    A later drain that repeats them after a crash so overwrites its own lines."""
    saved = read_or_empty(spark.read.text, path, "value string").first()
    if saved is None:
        spark.createDataFrame([(stamp,)], "value string").write.mode("overwrite").text(path)
    return saved["value"] if saved else stamp


def _archive_batch(layout: ArchiveLayout, stamp: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            sub = f"drain_ts={_saved_stamp(batch.sparkSession, batch_path(layout.stamps, batch_id), stamp)}/" if stamp else ""
            archive_lines(batch).write.mode("overwrite").text(batch_path(f"{layout.lines}/{sub}".rstrip("/"), batch_id))
            # Positions carry their partition's value counts, so that the totals need no pass over the records.
            positions = value_counts(
                batch.groupBy("topic", "partition"),
                (F.max("offset") + 1).alias("next_offset"), F.max_by("timestamp", "offset").alias("last_record_ts"),
            )
            positions.write.mode("overwrite").parquet(batch_path(layout.positions, batch_id))
            written = batch.sparkSession.read.schema(positions.schema).parquet(batch_path(layout.positions, batch_id))
            total_counts(written).write.mode("overwrite").parquet(batch_path(layout.counts, batch_id))
        finally:
            batch.unpersist()

    return write


def archive_topic(records: DataFrame, layout: ArchiveLayout, stamp: str | None = None, continuous: str | None = None):
    """Archive a streaming record DataFrame.

    With ``continuous`` (a processing-time interval such as ``"1 minute"``) the query keeps
    running and is returned; otherwise it runs as a drain and returns when done.
    """
    used = records.select("topic", "partition", "offset", "timestamp", "value")  # a key often repeats the whole value
    writer = used.writeStream.foreachBatch(_archive_batch(layout, stamp))
    if continuous:
        return writer.option("checkpointLocation", layout.checkpoint).trigger(processingTime=continuous).start()
    return run_available(writer, layout.checkpoint)


def read_archive(spark: SparkSession, layout: ArchiveLayout) -> DataFrame:
    """Archived lines (with ``drain_ts`` for drains). Only newlines end a line; a carriage
    return belongs to it."""
    df = read_or_empty(lambda path: spark.read.option("lineSep", "\n").text(path), layout.lines, "value string, drain_ts string")
    return df.withColumnRenamed("value", "line").drop("batch_id")


def committed_positions(spark: SparkSession, layout: ArchiveLayout) -> DataFrame:
    """Latest archived position per partition."""
    schema = "topic string, partition int, next_offset bigint, last_record_ts timestamp"
    p = read_or_empty(spark.read.parquet, layout.positions, schema)
    return p.groupBy("topic", "partition").agg(
        F.max("next_offset").alias("next_offset"), F.max_by("last_record_ts", "next_offset").alias("last_record_ts")
    )


def archived_value_counts(spark: SparkSession, layout: ArchiveLayout) -> DataFrame:
    c = read_or_empty(spark.read.parquet, layout.counts, "records bigint, null_values bigint, invalid_values bigint")
    return total_counts(c)


def drain_from_commits(
    spark: SparkSession,
    pending: DataFrame,
    archive_root: str,
    commit_log: str,
    group: str,
    stamp: str | None = None,
) -> dict:
    """Archive ``pending`` records (``topic, partition, offset, timestamp, text`` as listed
    by ``operators.topics.records_to_archive``) as one drain, then append the group's new
    positions to ``commit_log`` (a Parquet folder with the consumer-commit schema).

    Positions are committed only after the lines are written, so after a crash between the two
    the next drain reads the same records again. The lines go to a folder named after the
    drain's start positions and the time of its first try, which is saved before them: a
    repeated drain replaces its lines, and drains that begin in the same second stay apart.
    Returns the counts.
    """
    stamp = stamp or drain_stamp()
    pending = pending.persist()
    try:
        if pending.isEmpty():
            return {"records": 0, "lines": 0, "skipped_values": 0}
        valid = pending.where(F.col("text").isNotNull())
        starts = pending.groupBy("topic", "partition").agg(F.min("offset").alias("start"))
        start = starts.agg(F.hex(F.bit_xor(F.xxhash64("topic", "partition", "start")))).first()[0]
        stamp = _saved_stamp(spark, f"{commit_log}_stamps/start={start}", stamp)
        folder = f"{archive_root}/drain_ts={stamp}/start={start}"
        valid.select(F.explode(lines(F.col("text"))).alias("line")).write.mode("overwrite").text(folder)
        commits = pending.groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("committed_offset"), F.max_by("timestamp", "offset").alias("metadata_ts")
        )
        commits.select(
            F.lit(group).alias("group_id"), "topic", "partition", "committed_offset", "metadata_ts",
            F.current_timestamp().alias("committed_at"),
        ).write.mode("append").parquet(commit_log)
        counts = pending.agg(
            F.count("*").alias("records"), F.count(F.when(F.col("text").isNull(), 1)).alias("skipped_values"),
            F.coalesce(F.sum(F.when(F.col("text").isNotNull(), line_count(F.col("text")))), F.lit(0)).alias("lines"),
        ).first()
        return counts.asDict()
    finally:
        pending.unpersist()


def archive_integrity(expected_records: DataFrame, archived_lines: DataFrame) -> DataFrame:
    """Compare an archive with the records it should hold, as multisets of lines.

    ``expected_records`` are topic records (``value`` binary); ``archived_lines`` has a
    ``line`` column. Both sides are counted per distinct line before the full outer join,
    so a line repeated millions of times is one row on each side. Returns one row:
    ``expected_lines, archived_lines, missing_lines, extra_lines`` (lines short or in
    excess of the expected multiset).
    """
    want = archive_lines(expected_records).groupBy("line").agg(F.count("*").alias("w"))
    got = archived_lines.select("line").groupBy("line").agg(F.count("*").alias("g"))
    w = F.coalesce("w", F.lit(0))
    g = F.coalesce("g", F.lit(0))
    return want.join(got, "line", "full_outer").agg(
        F.sum(w).cast("bigint").alias("expected_lines"),
        F.sum(g).cast("bigint").alias("archived_lines"),
        F.sum(F.greatest(w - g, F.lit(0))).cast("bigint").alias("missing_lines"),
        F.sum(F.greatest(g - w, F.lit(0))).cast("bigint").alias("extra_lines"),
    )
