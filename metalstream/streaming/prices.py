"""The yearly-maximum report kept current while price rows are appended.

Both warehouse tables are read as streams, unioned as (material, date, price) and
aggregated per material and year. The state holds one row per material and year, so it
is bounded by the calendar. Each batch emits the complete report, which replaces the
previous one as a new table version: readers see one report or the next, never half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.functions.calendar import year_prefix
from metalstream.functions.numbers import usable_price
from metalstream.sources.versioned import VersionedTable
from metalstream.streaming.runner import run_available


def yearly_max_stream(material_rows: DataFrame, target: VersionedTable, checkpoint: str):
    """``material_rows``: streaming ``material, date, price``. Runs to the end of the
    available input."""
    report = (
        material_rows.select("material", year_prefix("date").alias("year"), usable_price("price").alias("price"))
        .groupBy("material", "year")
        .agg(F.max("price").alias("max_price"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        target.write(batch)

    return run_available(report.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def current_report(spark: SparkSession, target: VersionedTable) -> DataFrame:
    return target.read().orderBy(F.col("material").asc(), F.col("year").desc_nulls_last())
