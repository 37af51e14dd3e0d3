"""Yearly price reports over the warehouse tables.

Each report registers its table as a temporary view and runs the report through Spark
SQL, so callers can query the same view by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.operators import messages as M
from metalstream.operators import reports
from metalstream.operators.messages import BOT_AUTHOR_ID
from metalstream.operators.prices import PRICE_TABLES, loaded_prices, read_material_prices
from metalstream.plans.messages import USER_MESSAGES_SQL
from metalstream.session import work_root
from metalstream.sources.tables import read_table
from metalstream.sources.warehouse import JdbcWarehouse

# Reference SQL (DuckDB) for the yearly reports.
GOLD_YEARLY_MAX_SQL = """
SELECT substr(CAST(date AS VARCHAR), 1, 4) AS year,
       max(CASE WHEN isnan(usd_pm) THEN NULL ELSE usd_pm END) AS max_price
FROM gold_prices GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

SILVER_YEARLY_MAX_SQL = """
SELECT substr(CAST(date AS VARCHAR), 1, 4) AS year,
       max(CASE WHEN isnan(usd) THEN NULL ELSE usd END) AS max_price
FROM silver_prices GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

YEARLY_MAX_BY_MATERIAL_SQL = """
WITH rows AS (
  SELECT 'GOLD' AS material, date, usd_pm AS price FROM gold_prices
  UNION ALL SELECT 'SILVER', date, usd FROM silver_prices)
SELECT material, substr(CAST(date AS VARCHAR), 1, 4) AS year,
       max(CASE WHEN isnan(price) THEN NULL ELSE price END) AS max_price
FROM rows GROUP BY 1, 2 ORDER BY 1, 2 DESC NULLS LAST
"""

# Every answer with the report over the rows loaded until then, compared with that over all rows.
STALE_REPORT_ANSWERS_SQL = "WITH" + USER_MESSAGES_SQL + f""",
received AS (SELECT message_id, min(received_at) AS answered_at FROM chat_messages
             WHERE edited_at IS NULL AND author_id <> {BOT_AUTHOR_ID} GROUP BY 1),
asked AS (SELECT message_id, author_id, channel_id, answered_at,
                 CASE route WHEN 'gold_yearly_max' THEN 'GOLD' ELSE 'SILVER' END AS material
          FROM routed JOIN received USING (message_id) WHERE route IN ('gold_yearly_max', 'silver_yearly_max')),
loads AS (SELECT material, loaded_at, coalesce(substr(CAST(date AS VARCHAR), 1, 4), '') AS year,
                 CASE WHEN NOT isnan(v) THEN v END AS price
          FROM (SELECT *, CASE material WHEN 'GOLD' THEN value2 ELSE value1 END AS v FROM price_loads WHERE material IN ('GOLD', 'SILVER'))),
runs AS (SELECT material, loaded_at, year, max(price) AS price FROM loads GROUP BY 1, 2, 3),
shown AS (SELECT a.message_id, a.author_id, a.channel_id, a.answered_at, a.material, r.year, max(r.price) AS shown_price
          FROM asked a JOIN runs r ON r.material = a.material AND r.loaded_at <= a.answered_at GROUP BY ALL),
today AS (SELECT material, year, max(price) AS current_price FROM runs GROUP BY 1, 2)
SELECT message_id, author_id, channel_id, answered_at, material, nullif(year, '') AS year, shown_price, current_price
FROM shown JOIN today USING (material, year) WHERE shown_price IS DISTINCT FROM current_price
"""


def report_from_table(spark: SparkSession, table: DataFrame, material: str) -> DataFrame:
    """Yearly report of ``material`` over any DataFrame with its warehouse columns (a
    Parquet table, or a parallel JDBC read such as ``JdbcWarehouse.read(table, "date")``),
    exposed to SQL as view ``<material>_data``."""
    spec = next(s for s in PRICE_TABLES if s.material == material)
    view = f"{material.lower()}_data"
    table.createOrReplaceTempView(view)
    return spark.sql(reports.yearly_max_sql(view, spec.report_column))


def _view_report(spark: SparkSession, root: str, material: str, warehouse: JdbcWarehouse | None) -> DataFrame:
    spec = next(s for s in PRICE_TABLES if s.material == material)
    table = warehouse.read(spec.table, "date") if warehouse else read_table(spark, root, spec.table)
    return report_from_table(spark, table, material)


def gold_yearly_max(spark: SparkSession, root: str, warehouse: JdbcWarehouse | None = None) -> DataFrame:
    """Highest gold afternoon price per year, newest first; served from view ``gold_data``. A
    ``warehouse`` is read in place of the table folder."""
    return _view_report(spark, root, "GOLD", warehouse)


def silver_yearly_max(spark: SparkSession, root: str, warehouse: JdbcWarehouse | None = None) -> DataFrame:
    """Highest silver price per year, newest first; served from view ``silver_data``. A
    ``warehouse`` is read in place of the table folder."""
    return _view_report(spark, root, "SILVER", warehouse)


def yearly_max_by_material(spark: SparkSession, root: str, materials: tuple[str, ...] | None = None) -> DataFrame:
    """One yearly-maximum report over every material table; ``materials`` narrows it."""
    specs = tuple(s for s in PRICE_TABLES if materials is None or s.material in materials)
    return reports.yearly_max_by_material(read_material_prices(spark, root, specs))


def stale_report_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answered requests for a yearly report, and the years whose price has changed since: the price
    shown then, and the one of today. Loads with a null date are a year of their own."""
    work_root(spark)
    chat = read_table(spark, root, "chat_messages")
    asked = M.routed(M.user_messages(chat, columns=["author_id", "channel_id", "received_at", "content"]))
    material = F.when(F.col("route") == "gold_yearly_max", "GOLD").when(F.col("route") == "silver_yearly_max", "SILVER")
    requests = asked.select("message_id", "author_id", "channel_id", F.col("received_at").alias("answered_at"), material.alias("material"))
    return reports.stale_answers(requests.where("material is not null"), loaded_prices(read_table(spark, root, "price_loads")))
