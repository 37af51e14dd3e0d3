"""Jobs that keep the stored prices right and the raw store small: reconciling the price tables with the
feed, repairing shifted decimal points, and dropping responses that newer ones make needless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.operators import feed as OF
from metalstream.operators import prices as P
from metalstream.plans.feed import FEED_OUTCOMES_SQL
from metalstream.session import job_folder, run_folder
from metalstream.sources.tables import read_table
from metalstream.sources.versioned import VersionedTable

PRICE_TABLE_RECONCILE_SQL = FEED_OUTCOMES_SQL + """,
sides AS (
  SELECT material, price_date AS date, value1, value2, 1 AS fed, 0 AS stored
  FROM outcomes WHERE outcome = 'accepted' AND material IN ('GOLD', 'SILVER')
  UNION ALL SELECT 'GOLD', date, usd_am, usd_pm, 0, 1 FROM gold_prices
  UNION ALL SELECT 'SILVER', date, usd, alt_price, 0, 1 FROM silver_prices),
counts AS (SELECT material, date, value1, value2, CAST(sum(fed) AS BIGINT) AS fed, CAST(sum(stored) AS BIGINT) AS stored FROM sides GROUP BY 1, 2, 3, 4)
SELECT *, greatest(fed - stored, 0) AS missing, greatest(stored - fed, 0) AS unexplained FROM counts
"""

PRICE_SCALE_REPAIR_SQL = """
WITH v AS (
  SELECT 'GOLD' AS material, 'usd_am' AS price_column, date, usd_am AS price FROM gold_prices
  UNION ALL SELECT 'GOLD', 'usd_pm', date, usd_pm FROM gold_prices
  UNION ALL SELECT 'SILVER', 'usd', date, usd FROM silver_prices
  UNION ALL SELECT 'SILVER', 'alt_price', date, alt_price FROM silver_prices),
p AS (SELECT material, price_column, date, price, count(*) AS "rows" FROM v
      WHERE date IS NOT NULL AND price > 0 AND isfinite(price) GROUP BY 1, 2, 3, 4),
b AS (SELECT material, price_column, date, min(price) AS base FROM p GROUP BY 1, 2, 3),
n AS (SELECT material, price_column, date, list_sort(list(base) OVER (
        PARTITION BY material, price_column ORDER BY date ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)) AS near FROM b),
l AS (SELECT material, price_column, date, near[(len(near) + 1) // 2] AS level FROM n)
SELECT material, price_column, date, price, level, CAST(s AS INTEGER) AS shift, price / pow(10, s) AS repaired_price, "rows"
FROM p JOIN l USING (material, price_column, date), (SELECT unnest(range(-20, 21)) AS s)
WHERE s <> 0 AND abs(price / pow(10, s) - level) <= 0.25 * level
"""

FEED_RETENTION_SQL = FEED_OUTCOMES_SQL + """,
needed AS (
  SELECT response_id FROM outcomes WHERE outcome = 'accepted'
  QUALIFY rank() OVER (PARTITION BY material, price_date, value1, value2 ORDER BY fetched_at DESC, response_id DESC) = 1
  UNION SELECT response_id FROM feed_responses
  QUALIFY rank() OVER (PARTITION BY material, request_date ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT response_id, material, request_date, fetched_at, CAST(coalesce(octet_length(encode(body)), 0) AS BIGINT) AS body_bytes
FROM feed_responses WHERE response_id NOT IN (SELECT response_id FROM needed)
"""


def price_table_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """How often each combination of material, date and values was accepted from the feed (``fed``) and
    stands in the price tables (``stored``), with what is ``missing`` there or ``unexplained``."""
    accepted = OF.accepted_rows(OF.feed_outcomes(read_table(spark, root, "feed_responses")))
    fed = accepted.select("material", F.col("price_date").alias("date"), "value1", "value2")
    return P.reconcile_prices(fed, P.stored_prices({s.table: read_table(spark, root, s.table) for s in P.PRICE_TABLES}))


def price_scale_repair(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Find prices whose decimal point is shifted and write repaired copies of the price tables.

    Returned are the misplaced prices with their repair. The copies are versioned tables in ``into``,
    named like the loaded ones, which stay as they are; ``reports.report_from_table`` takes them."""
    into, staged = job_folder(spark, "price_scale_repair", into), run_folder(spark, "misplaced_prices")
    tables = {s.table: read_table(spark, root, s.table) for s in P.PRICE_TABLES}
    P.misplaced_prices(P.column_prices(tables)).write.parquet(staged)
    found = spark.read.parquet(staged)
    for spec in P.PRICE_TABLES:
        repaired = P.with_repairs(tables[spec.table], found.where(F.col("material") == spec.material), spec.value_columns)
        VersionedTable(spark, f"{into}/{spec.table}").write(repaired)
    return found


def feed_retention(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Write the raw store without the responses that newer ones make needless, and return those.

    The new store is a version of the table in ``into``, from which later runs go on; its readers see
    the old version until the new one is whole."""
    store = VersionedTable(spark, f"{job_folder(spark, 'feed_retention', into)}/feed_responses")
    responses = read_table(spark, root, "feed_responses") if store.current() is None else store.read()
    staged = run_folder(spark, "needed_responses")
    OF.needed_responses(responses).write.parquet(staged)
    needed = spark.read.parquet(staged)
    size = F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("body_bytes")
    needless = responses.select("response_id", "material", "request_date", "fetched_at", size).join(needed, "response_id", "left_anti")
    if not needless.isEmpty() or store.current() is None:
        store.write(responses.join(needed, "response_id", "left_semi").select(responses.columns))
    return needless
