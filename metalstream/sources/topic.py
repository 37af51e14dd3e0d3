"""The keyed payload topic: Kafka, or a folder of Parquet records.

Both take ``key, value`` rows in numbered batches. ``ParquetTopic`` replaces a batch that is
published again, so each record stands there once; Kafka can't, so a batch repeated after a
crash is delivered at least once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.operators.sequences import with_row_numbers
from metalstream.sources.tables import read_or_empty
from metalstream.streaming.runner import batch_path

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


@dataclass
class ParquetTopic:
    """Records ``topic, partition, offset, timestamp, key, value`` below ``root``, in one folder per
    batch. A record's key decides its partition; offsets go on from those of earlier batches."""

    spark: SparkSession
    root: str
    topic: str = "chat_payloads"
    partitions: int = 4

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.root).select(*RECORD_COLUMNS)

    def _earlier(self, batch_id: int | None) -> DataFrame:
        schema = "partition int, offset bigint, batch_id int"
        rows = read_or_empty(self.spark.read.parquet, self.root, schema)
        return rows if batch_id is None else rows.where(F.col("batch_id") < batch_id)

    def append(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Publish ``records`` (``key, value``, and ``message_id`` for their order) as a new batch, or
        as ``batch_id``, in place of an earlier try of it."""
        earlier = self._earlier(batch_id)
        if batch_id is None:
            last = earlier.agg(F.max("batch_id")).first()[0]
            batch_id = 0 if last is None else last + 1
        ends = {r["partition"]: r["end"] for r in earlier.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
        begin = F.lit(0).cast("bigint")
        for partition, end in ends.items():
            begin = F.when(F.col("partition") == partition, F.lit(end)).otherwise(begin)
        order = [c for c in ("message_id", "key", "value") if c in records.columns]
        dealt = records.select(*order, F.pmod(F.hash("key"), F.lit(self.partitions)).alias("partition"))
        rows = with_row_numbers(dealt, ["partition"], order, "number").select(
            F.lit(self.topic).alias("topic"), "partition", (begin + F.col("number")).alias("offset"),
            F.current_timestamp().alias("timestamp"), "key", "value",
        )
        rows.write.mode("overwrite").parquet(batch_path(self.root, batch_id))


@dataclass
class KafkaTopic:
    """A topic on a broker; ``options`` (such as ``kafka.bootstrap.servers``) go to Spark's
    Kafka source and sink. Records have its ``topic, partition, offset, timestamp, key, value``."""

    spark: SparkSession
    topic: str
    options: dict = field(default_factory=dict)

    def source_options(self) -> dict:
        return {**self.options, "subscribe": self.topic, "startingOffsets": "earliest"}

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.source_options())
        return reader.load().select(*RECORD_COLUMNS)

    def read_stream(self, max_offsets_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.source_options())
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select(*RECORD_COLUMNS)

    def append(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Publish ``key, value`` rows; the producer's key hash chooses the partition."""
        records.select("key", "value").write.format("kafka").options(**self.options).option("topic", self.topic).save()
