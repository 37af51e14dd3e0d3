"""Streaming message routing and hourly route counts.

Routing: a streaming aggregate keyed by message id keeps, in the checkpointed state
store, the earliest received copy of every user message seen so far (deterministic
whatever order rows arrive in within a batch). Each micro-batch routes and writes only the
ids it is the first to see, with the payloads to publish, into folders named by batch id;
a replayed batch recomputes the same rows from the same state and overwrites its own
folder, so across stops and restarts every message is written once. The state holds one
entry per message id, partitioned over the shuffle partitions; use the RocksDB state store
provider for long histories.

Hourly counts: a second streaming query reads the routed messages as they are written,
keeps only messages received within ``lateness`` of being sent, and counts them per UTC
hour of ``sent_at`` with a watermark, so window state older than the lateness bound is
dropped from the checkpoint. Updated counts are written per batch; the current count of a
window is the one from its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.functions.commands import Vocabulary
from metalstream.operators import messages as M
from metalstream.streaming.runner import batch_path, run_available

_ROUTED = [*M.ROUTE_COLUMNS, "received_at"]


@dataclass(frozen=True)
class StreamLayout:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str = "routes") -> str:
        return f"{self.root}/_checkpoint/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def route_stream(chat: DataFrame, layout: StreamLayout, vocab: Vocabulary = Vocabulary(), bot_author_id: int = M.BOT_AUTHOR_ID,
                 publish: Callable[[DataFrame, int], object] | None = None):
    """Route each new user message once and stage its publish payload; runs to the end of
    the available input (call again to resume).

    ``publish`` (``ParquetTopic(...).append`` or ``KafkaTopic(...).append``) receives each
    batch's staged payloads and its id after they are written. A marker per batch keeps a
    replayed batch from publishing again; if a crash falls between publishing and the marker,
    a Parquet topic replaces the batch, and a Kafka topic receives it twice.
    """
    users = chat.where(F.col("edited_at").isNull() & ~F.col("author_id").eqNullSafe(F.lit(bot_author_id)))
    cols = ["author_id", "content", "sent_at", "received_at"]
    # Per message id the state keeps the earliest received copy seen so far and the
    # timestamps of the first and the latest micro-batch that touched the id; in
    # streaming current_timestamp() is the batch's own, replay-stable timestamp.
    stamped = users.withColumn("_batch_ts", F.current_timestamp())
    seen = stamped.groupBy("message_id").agg(
        F.min_by(F.struct(*cols), M.earliest_order()).alias("m"),
        F.min("_batch_ts").alias("first_batch"),
        F.max("_batch_ts").alias("this_batch"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.where(F.col("first_batch") == F.col("this_batch")).select("message_id", "m.*")
        path = batch_path(layout.table("routes"), batch_id)
        M.routed(fresh, vocab).select(*_ROUTED).write.mode("overwrite").parquet(path)
        saved = spark.read.parquet(path)
        outbox = batch_path(layout.table("outbox"), batch_id)
        M.publish_payloads(saved).write.mode("overwrite").parquet(outbox)
        marker = batch_path(layout.table("published"), batch_id)
        if publish is not None and not _exists(spark, marker):
            publish(spark.read.parquet(outbox), batch_id)
            spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(marker)

    return run_available(seen.writeStream.outputMode("update").foreachBatch(write), layout.checkpoint("routes"))


def routes_so_far(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return spark.read.parquet(layout.table("routes")).select(*M.ROUTE_COLUMNS)


def hourly_route_counts_stream(routed: DataFrame, layout: StreamLayout, lateness_seconds: int = 7 * 86_400):
    """Maintain per-hour, per-route counts from a stream of routed messages (each message
    once, as ``route_stream`` writes them)."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("sent_at")
    on_time = routed.where(delay_us <= F.lit(lateness_seconds * 1_000_000))
    # A message counts only if received within the lateness of being sent, and messages
    # are routed as they are received, so window state older than the newest sent_at
    # minus the lateness (plus a day of margin for clock skew) can never change again.
    counts = (
        on_time.withWatermark("sent_at", f"{lateness_seconds + 86_400} seconds")
        .groupBy(F.window("sent_at", "1 hour").alias("w"), "route")
        .agg(F.count("*").alias("messages"))
        .select(F.col("w.start").alias("window_start"), "route", "messages")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(batch_path(layout.table("counts"), batch_id))

    return run_available(counts.writeStream.outputMode("update").foreachBatch(write), layout.checkpoint("counts"))


def routed_stream(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The routed messages written by ``route_stream``, read as a stream."""
    schema = spark.read.parquet(layout.table("routes")).schema
    return spark.readStream.schema(schema).parquet(layout.table("routes"))


def hourly_counts_so_far(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    c = spark.read.parquet(layout.table("counts"))
    return c.groupBy("window_start", "route").agg(F.max_by("messages", "batch").alias("messages"))
