"""Continuous ingest of saved feed responses.

New response rows are validated exactly as the batch ingest does. Each micro-batch writes
its staged outcomes once, then appends accepted rows to the per-material warehouse tables
and rejects to the quarantine, all into folders named by batch id: a replayed batch
overwrites its own folders, so a stop or crash at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.functions import feed as FF
from metalstream.operators import feed as OF
from metalstream.streaming.runner import batch_path, run_available

_TABLE_COLUMNS = {"GOLD": ("gold_prices", "usd_am", "usd_pm"), "SILVER": ("silver_prices", "usd", "alt_price")}


@dataclass(frozen=True)
class FeedStreamLayout:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _ingest_batch(spark: SparkSession, layout: FeedStreamLayout, materials: Sequence[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        staged_path = batch_path(layout.table("staged"), batch_id)
        OF.feed_outcomes(batch, materials).write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        accepted = staged.where(F.col("outcome") == FF.ACCEPTED)
        for material in materials:
            table, a, b = _TABLE_COLUMNS[material]
            accepted.where(F.col("material") == material).select(
                F.col("price_date").alias("date"), F.col("value1").alias(a), F.col("value2").alias(b)
            ).write.mode("overwrite").parquet(batch_path(layout.table(table), batch_id))
        OF.rejected_rows(staged).write.mode("overwrite").parquet(batch_path(layout.table("feed_quarantine"), batch_id))

    return write


def ingest_stream(responses: DataFrame, layout: FeedStreamLayout, materials: Sequence[str] = ("GOLD", "SILVER")):
    """Run the continuous ingest over everything available, then stop (call again to
    resume)."""
    unknown = set(materials) - set(_TABLE_COLUMNS)
    if unknown:
        raise ValueError(f"no price table for {', '.join(sorted(unknown))}")
    spark = responses.sparkSession
    return run_available(responses.writeStream.foreachBatch(_ingest_batch(spark, layout, materials)), layout.checkpoint)


def accepted_so_far(spark: SparkSession, layout: FeedStreamLayout) -> DataFrame:
    staged = spark.read.parquet(layout.table("staged"))
    return OF.accepted_rows(staged)
