"""Price analytics over the warehouse tables (GOLD from gold_prices.usd_pm, SILVER from
silver_prices.usd)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metalstream.operators import prices as P
from metalstream.sources.tables import read_table

# DuckDB reference SQL. ROWS holds one row per warehouse row; SERIES the daily series.
_ROWS = """
rows AS (
  SELECT 'GOLD' AS material, date, usd_pm AS price FROM gold_prices
  UNION ALL SELECT 'SILVER', date, usd FROM silver_prices)"""
_SERIES = _ROWS + """,
series AS (
  SELECT material, date, max(price) AS price FROM rows
  WHERE date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY 1, 2)"""

DAILY_RETURNS_SQL = "WITH" + _SERIES + """,
lagged AS (SELECT material, date, lag(date) OVER w AS prev_date, price, lag(price) OVER w AS prev_price
           FROM series WINDOW w AS (PARTITION BY material ORDER BY date))
SELECT material, date, prev_date, price, prev_price,
       CASE WHEN prev_price <> 0 THEN price / prev_price - 1 END AS pct_change
FROM lagged WHERE prev_date IS NOT NULL
"""

MOVING_AVERAGE_PRICE_SQL = "WITH" + _SERIES + """
SELECT material, date, price,
       CAST(count(price) OVER w AS INTEGER) AS points, avg(price) OVER w AS moving_avg
FROM series WINDOW w AS (PARTITION BY material ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

ROLLING_VOLATILITY_SQL = "WITH" + _SERIES + """,
pos AS (SELECT * FROM series WHERE price > 0),
ret AS (SELECT material, date, ln(price / lag(price) OVER (PARTITION BY material ORDER BY date)) AS r FROM pos),
r2 AS (SELECT * FROM ret WHERE r IS NOT NULL),
win AS (SELECT material, date, count(r) OVER w AS n, stddev_samp(r) OVER w AS volatility
        FROM r2 WINDOW w AS (PARTITION BY material ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))
SELECT material, date, volatility FROM win WHERE n = 21
"""

RUNNING_ALL_TIME_HIGH_SQL = "WITH" + _SERIES + """
SELECT material, date, price,
       max(price) OVER (PARTITION BY material ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_time_high,
       coalesce(price > max(price) OVER (PARTITION BY material ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS new_high
FROM series
"""

MAX_DRAWDOWN_YEARLY_SQL = "WITH" + _SERIES + """,
pk AS (SELECT material, CAST(year(date) AS INTEGER) AS year, price,
              max(price) OVER (PARTITION BY material, year(date) ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
       FROM series WHERE price > 0)
SELECT material, year, max(1 - price / peak) AS max_drawdown FROM pk GROUP BY 1, 2
"""

PRICE_JUMP_OUTLIERS_SQL = "WITH" + _SERIES + """,
lagged AS (SELECT material, date, price, lag(date) OVER w AS prev_date, lag(price) OVER w AS prev_price
           FROM series WINDOW w AS (PARTITION BY material ORDER BY date))
SELECT material, date, price, prev_date, prev_price, price / prev_price AS ratio
FROM lagged WHERE prev_price > 0 AND abs(price / prev_price - 1) > 0.5
"""

GOLD_SILVER_RATIO_SQL = "WITH" + _SERIES + """
SELECT g.date, g.price AS gold_usd, s.price AS silver_usd, g.price / s.price AS ratio
FROM series g JOIN series s ON g.date = s.date AND g.material = 'GOLD' AND s.material = 'SILVER'
WHERE s.price > 0
"""

MONTHLY_MAX_PRICE_SQL = "WITH" + _ROWS + """
SELECT material, strftime(date, '%Y-%m') AS month,
       max(CASE WHEN isnan(price) THEN NULL ELSE price END) AS max_price, count(*) AS rows
FROM rows WHERE date IS NOT NULL GROUP BY 1, 2
"""

PRICE_DATE_CONFLICTS_SQL = "WITH" + _ROWS + """
SELECT material, date, count(DISTINCT price) AS distinct_prices, min(price) AS min_price,
       max(price) AS max_price, count(*) AS rows
FROM rows WHERE date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
GROUP BY 1, 2 HAVING count(DISTINCT price) >= 2
"""

YEARLY_MAX_DATE_SQL = "WITH" + _ROWS + """,
ok AS (SELECT material, date, price, CAST(year(date) AS INTEGER) AS year FROM rows
       WHERE date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
best AS (SELECT material, year, max(price) AS max_price FROM ok GROUP BY 1, 2)
SELECT b.material, b.year, b.max_price, min(o.date) AS max_date, count(DISTINCT o.date) AS days_at_max
FROM best b JOIN ok o ON o.material = b.material AND o.year = b.year AND o.price = b.max_price
GROUP BY 1, 2, 3
"""

YEARLY_PRICE_RANGE_SQL = "WITH" + _ROWS + """,
pairs AS (SELECT DISTINCT material, date, price FROM rows
          WHERE date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price))
SELECT material, CAST(year(date) AS INTEGER) AS year, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, count(*) AS pairs, count(DISTINCT date) AS days
FROM pairs GROUP BY 1, 2
"""

AM_PM_SPREAD_YEARLY_SQL = """
WITH d AS (SELECT DISTINCT date, usd_am, usd_pm FROM gold_prices
           WHERE date IS NOT NULL AND usd_am IS NOT NULL AND usd_pm IS NOT NULL
             AND NOT isnan(usd_am) AND NOT isnan(usd_pm))
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS pairs, avg(usd_pm - usd_am) AS avg_spread,
       max(abs(usd_pm - usd_am)) AS max_abs_spread
FROM d GROUP BY 1
"""

PRICE_MISSING_WEEKDAYS_SQL = "WITH" + _ROWS + """,
dated AS (SELECT * FROM rows WHERE date IS NOT NULL),
priced AS (SELECT DISTINCT material, date FROM dated WHERE price IS NOT NULL AND NOT isnan(price)),
bounds AS (SELECT material, min(date) AS lo, max(date) AS hi FROM priced GROUP BY 1),
cal AS (SELECT material, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
wk AS (SELECT * FROM cal WHERE isodow(date) <= 5),
counts AS (SELECT material, date, count(*) AS rows FROM dated GROUP BY 1, 2)
SELECT w.material, w.date, coalesce(c.rows, 0) AS rows
FROM wk w LEFT JOIN counts c USING (material, date)
WHERE NOT EXISTS (SELECT 1 FROM priced p WHERE p.material = w.material AND p.date = w.date)
"""

PRICE_TREND_FIT_SQL = "WITH" + _SERIES + """,
pts AS (SELECT material, (date - DATE '1990-01-01') / 365.25 AS x, ln(price) AS y FROM series WHERE price > 0)
SELECT material, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2
FROM pts GROUP BY 1 HAVING count(DISTINCT x) >= 2
"""

PRICE_TABLE_COMPACTION_SQL = """
SELECT 'GOLD' AS material, date, usd_am AS price_a, usd_pm AS price_b, count(*) AS copies
FROM gold_prices GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'SILVER', date, usd, alt_price, count(*) FROM silver_prices GROUP BY 1, 2, 3, 4
"""


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return P.read_material_prices(spark, root)


def _series(spark: SparkSession, root: str) -> DataFrame:
    return P.daily_series(_rows(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change between consecutive priced days of each material."""
    return P.daily_returns(_series(spark, root))


def moving_average_price(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Mean price over each priced day and the ``n - 1`` priced days before it."""
    return P.moving_average(_series(spark, root), n)


def rolling_volatility(spark: SparkSession, root: str, w: int = 21) -> DataFrame:
    """Sample standard deviation of the last ``w`` daily log returns."""
    return P.rolling_volatility(_series(spark, root), w)


def running_all_time_high(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum of each material's daily price, flagging new highs."""
    return P.running_all_time_high(_series(spark, root))


def max_drawdown_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Largest fall from a within-year running peak, per material and year."""
    return P.max_drawdown_yearly(_series(spark, root))


def price_jump_outliers(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Daily prices that move more than ``threshold`` against the previous priced day."""
    return P.price_jumps(_series(spark, root), threshold)


def approx_yearly_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median daily price per material and year."""
    return P.approx_yearly_median(_series(spark, root))


def gold_silver_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Gold-to-silver ratio on days both are priced."""
    return P.gold_silver_ratio(_series(spark, root))


def monthly_max_price(spark: SparkSession, root: str) -> DataFrame:
    """Highest price per material and month, with the month's row count."""
    return P.monthly_max(_rows(spark, root))


def price_date_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose appended rows carry two or more different prices."""
    return P.date_conflicts(_rows(spark, root))


def yearly_max_date(spark: SparkSession, root: str) -> DataFrame:
    """Yearly high, the first date reaching it and how many dates reached it."""
    return P.yearly_max_date(_rows(spark, root))


def yearly_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Yearly low, high and mean over distinct (date, price) pairs."""
    return P.yearly_price_range(_rows(spark, root))


def am_pm_spread_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Gold's afternoon-minus-morning spread per year."""
    return P.am_pm_spread_yearly(read_table(spark, root, "gold_prices"))


def price_missing_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays without a usable price between each material's first and last priced day."""
    return P.missing_weekdays(_rows(spark, root))


def price_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Log-linear growth trend per material."""
    return P.trend_fit(_series(spark, root))


PRICE_REVISION_HISTORY_SQL = """
WITH p AS (SELECT material, date, loaded_at, append_id, CASE material WHEN 'GOLD' THEN value2 WHEN 'SILVER' THEN value1 END AS price
           FROM price_loads),
k AS (SELECT * FROM p WHERE date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
n AS (SELECT *, row_number() OVER (PARTITION BY material, date ORDER BY loaded_at, append_id) AS load,
             count(*) OVER (PARTITION BY material, date) AS loads FROM k),
g AS (SELECT material, date, price, count(*) AS appends, min(load) AS first, max(load) AS last, min(loaded_at) AS first_loaded_at,
             max(loaded_at) AS last_loaded_at, max(loads) AS loads FROM n GROUP BY 1, 2, 3)
SELECT material, date, CAST(rank() OVER (PARTITION BY material, date ORDER BY first) AS INTEGER) AS revision, price, appends,
       first_loaded_at, last_loaded_at, last = loads AS is_current
FROM g
"""


def price_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Per material and date, the distinct prices in the order they were first loaded, how often and when
    each was loaded, and which is the current one."""
    return P.revisions(P.loaded_prices(read_table(spark, root, "price_loads")))
