"""Loading a range of days into the standing warehouse tables, each material and day once.

A run first stages all that it will add, ledger entries included, in a folder of its own. Then it
moves the staged files into the tables and last the entries into the ledger. A file is moved in one
step, so a run that stops anywhere leaves nothing half done: the next one first finishes what was
staged in full, ignores what was not, and then loads what the ledger still lacks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.functions.feed import ACCEPTED
from metalstream.operators import feed as OF
from metalstream.operators.prices import PRICE_TABLES
from metalstream.plans.feed import DEFAULT_MATERIALS, FEED_OUTCOMES_SQL, feed_request_calendar
from metalstream.session import job_folder
from metalstream.sources.files import file_system, is_written, move_files
from metalstream.sources.tables import read_or_empty, read_table, table_path

LEDGER = "material string, run_date date, response_id bigint, accepted bigint, rejected bigint"

FEED_BACKFILL_SQL = FEED_OUTCOMES_SQL + """,
span AS (SELECT min(request_date) AS lo, max(request_date) AS hi FROM feed_responses WHERE material IN ('GOLD', 'SILVER')),
days AS (SELECT m.material, CAST(d AS DATE) AS run_date FROM (SELECT unnest(['GOLD', 'SILVER']) AS material) m, span,
                unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS t(d) WHERE isodow(d) <= 5),
pick AS (SELECT material, request_date, arg_max_null(response_id, (fetched_at, response_id)) AS response_id FROM feed_responses GROUP BY 1, 2),
n AS (SELECT response_id, count(*) FILTER (WHERE outcome = 'accepted') AS accepted, count(*) FILTER (WHERE outcome <> 'accepted') AS rejected
      FROM outcomes GROUP BY 1)
SELECT d.material, d.run_date, p.response_id, coalesce(n.accepted, 0) AS accepted, coalesce(n.rejected, 0) AS rejected
FROM days d LEFT JOIN pick p ON p.material = d.material AND p.request_date = d.run_date LEFT JOIN n ON n.response_id = p.response_id
"""


def _ledger(spark: SparkSession, into: str) -> DataFrame:
    return read_or_empty(spark.read.schema(LEDGER).parquet, table_path(into, "feed_ledger"), LEDGER)


def _stage(days: DataFrame, responses: DataFrame, materials: Sequence[str], folder: str) -> None:
    """Write what loading ``days`` adds to each table; the ledger entries last, as they complete it."""
    spark = days.sparkSession
    newest = OF.latest_responses(responses).select("material", F.col("request_date").alias("run_date"), "response_id")
    picked = days.select("material", "run_date").join(newest, ["material", "run_date"])
    picked.write.parquet(f"{folder}/picked")
    picked = spark.read.parquet(f"{folder}/picked")
    outcomes = OF.feed_outcomes(responses.join(picked.select("response_id"), "response_id", "left_semi"), materials)
    outcomes.write.parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    for spec in PRICE_TABLES:
        names = (spec.other_column, spec.report_column) if spec.material == "GOLD" else (spec.report_column, spec.other_column)
        rows = outcomes.where((F.col("outcome") == ACCEPTED) & (F.col("material") == spec.material))
        rows.select(F.col("price_date").alias("date"), F.col("value1").alias(names[0]), F.col("value2").alias(names[1])).write.parquet(f"{folder}/{spec.table}")
    OF.rejected_rows(outcomes).write.parquet(f"{folder}/feed_quarantine")
    accepted = F.col("outcome") == ACCEPTED
    counts = outcomes.groupBy("response_id").agg(F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("rejected"))
    entries = picked.join(counts, "response_id", "left").na.fill(0, ["accepted", "rejected"])
    entries.select("material", "run_date", "response_id", "accepted", "rejected").write.parquet(f"{folder}/feed_ledger")


def _publish(spark: SparkSession, into: str, batch: str) -> None:
    """Move the staged files of ``batch`` into their tables; the ledger's last."""
    for table in (*(spec.table for spec in PRICE_TABLES), "feed_quarantine", "feed_ledger"):
        move_files(spark, f"{into}/backfill/{batch}/{table}", table_path(into, table), batch)


def _batches(spark: SparkSession, into: str) -> list[str]:
    fs, path = file_system(spark, into)
    folder = path(f"{into}/backfill")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def feed_backfill(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
                  materials: Sequence[str] = DEFAULT_MATERIALS, into: str | None = None) -> DataFrame:
    """Load every weekday of the range (default: all days with saved responses) into the price tables
    of warehouse ``into``, as the daily runs would have, and return the ledger of these days.

    Days in the ledger are not loaded again; a day without a saved response is tried by every run.
    One backfill at a time may write to a warehouse."""
    into = job_folder(spark, "warehouse", into)
    for batch in _batches(spark, into):
        if is_written(spark, f"{into}/backfill/{batch}/feed_ledger"):
            _publish(spark, into, batch)
    days = feed_request_calendar(spark, root, start, end, materials).select("material", F.col("request_date").alias("run_date"))
    missing = days.join(_ledger(spark, into), ["material", "run_date"], "left_anti")
    responses = OF.select_materials(read_table(spark, root, "feed_responses"), materials)
    batch = f"batch-{len(_batches(spark, into)):08d}"
    _stage(missing, responses, materials, f"{into}/backfill/{batch}")
    _publish(spark, into, batch)
    return days.join(_ledger(spark, into), ["material", "run_date"], "left").na.fill(0, ["accepted", "rejected"])
