"""Price-feed jobs: request calendar, ingest, quarantine, latest responses, keyed merge,
catch-up, daily run and feed-quality reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.functions import feed as FF
from metalstream.functions.calendar import year_prefix
from metalstream.operators import feed as OF
from metalstream.operators.prices import PRICE_TABLES
from metalstream.session import job_folder, run_folder
from metalstream.sources.feed_http import Fetcher, fetch_feed, http_fetch
from metalstream.sources.feed_table import PUSHDOWN_CONF, price_feed
from metalstream.sources.tables import read_table
from metalstream.sources.versioned import VersionedTable
from metalstream.sources.warehouse import ParquetWarehouse

DEFAULT_MATERIALS = ("GOLD", "SILVER")

# DuckDB reference SQL for the feed validation, written independently of the Spark
# parser: every data row with its outcome and typed values.
FEED_OUTCOMES_SQL = r"""
WITH resp AS (
  SELECT response_id, material, request_date, fetched_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.dataset.data') = 'ARRAY' END, false) AS ok
  FROM feed_responses),
bad_env AS (
  SELECT response_id, material, request_date, fetched_at, CAST(NULL AS INTEGER) AS row_index,
         'bad_envelope' AS outcome, NULL::VARCHAR AS rowj
  FROM resp WHERE NOT ok),
elems AS (
  SELECT response_id, material, request_date, fetched_at, CAST(i AS INTEGER) AS row_index,
         json_extract(body, '$.dataset.data[' || i || ']') AS rowj
  FROM (SELECT *, unnest(range(CAST(CASE WHEN ok THEN json_array_length(body, '$.dataset.data') ELSE 0 END AS BIGINT))) AS i FROM resp)),
vals AS (
  SELECT *,
    json_type(rowj) = 'ARRAY' AS is_arr,
    CASE WHEN json_type(rowj) = 'ARRAY' THEN json_array_length(rowj) ELSE 0 END AS n,
    json_extract_string(rowj, '$[0]') AS v0,
    json_type(rowj, '$[1]') AS t1, json_extract_string(rowj, '$[1]') AS v1,
    json_type(rowj, '$[2]') AS t2, json_extract_string(rowj, '$[2]') AS v2
  FROM elems),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(v0, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(v0, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN t1 IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (t1 = 'VARCHAR' AND regexp_full_match(v1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN TRY_CAST(v1 AS DOUBLE) END AS x1,
    CASE WHEN t2 IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (t2 = 'VARCHAR' AND regexp_full_match(v2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN TRY_CAST(v2 AS DOUBLE) END AS x2
  FROM vals),
outcomes AS (
  SELECT response_id, material, request_date, fetched_at, row_index,
    CASE WHEN n < 3 THEN 'short_row'
         WHEN d IS NULL THEN 'bad_date'
         WHEN x1 IS NULL OR x2 IS NULL OR isnan(x1) OR isnan(x2) OR isinf(x1) OR isinf(x2) THEN 'bad_price'
         ELSE 'accepted' END AS outcome,
    d AS price_date, x1 AS value1, x2 AS value2
  FROM typed
  UNION ALL
  SELECT response_id, material, request_date, fetched_at, row_index, outcome, NULL, NULL, NULL FROM bad_env)
"""

PRICE_FEED_INGEST_SQL = FEED_OUTCOMES_SQL + """
SELECT response_id, material, row_index, price_date, value1, value2
FROM outcomes WHERE outcome = 'accepted' AND material IN ('GOLD', 'SILVER')
"""

FEED_REJECTS_SQL = FEED_OUTCOMES_SQL + """
SELECT response_id, material, request_date, row_index, outcome AS reason
FROM outcomes WHERE outcome <> 'accepted' AND material IN ('GOLD', 'SILVER')
"""

FEED_REJECT_SUMMARY_SQL = FEED_OUTCOMES_SQL + """
SELECT material, strftime(request_date, '%Y-%m') AS month, outcome, count(*) AS rows
FROM outcomes GROUP BY 1, 2, 3
"""

FEED_REQUEST_MISMATCH_SQL = FEED_OUTCOMES_SQL + """
SELECT response_id, row_index, material, request_date, price_date,
       CAST(price_date - request_date AS INTEGER) AS days_off
FROM outcomes WHERE outcome = 'accepted' AND price_date <> request_date
"""

INGEST_TO_REPORT_SQL = FEED_OUTCOMES_SQL + """
SELECT o.material, substr(CAST(o.price_date AS VARCHAR), 1, 4) AS year,
       max(CASE m.report_position WHEN 1 THEN o.value1 WHEN 2 THEN o.value2 END) AS max_price
FROM outcomes o JOIN metals m ON m.material = o.material
WHERE o.outcome = 'accepted' AND o.material IN ('GOLD', 'SILVER')
GROUP BY 1, 2 ORDER BY 1, 2 DESC
"""

PRICE_UPSERT_LATEST_SQL = FEED_OUTCOMES_SQL + """
SELECT material, price_date, arg_max_null(value1, (fetched_at, response_id, -row_index)) AS value1,
       arg_max_null(value2, (fetched_at, response_id, -row_index)) AS value2,
       arg_max_null(response_id, (fetched_at, response_id, -row_index)) AS response_id
FROM outcomes WHERE outcome = 'accepted' AND material IN ('GOLD', 'SILVER')
GROUP BY 1, 2
"""

FEED_LATEST_RESPONSES_SQL = """
SELECT material, request_date, arg_max_null(response_id, (fetched_at, response_id)) AS response_id,
       max(fetched_at) AS fetched_at, arg_max_null(http_status, (fetched_at, response_id)) AS http_status,
       count(*) AS fetches
FROM feed_responses GROUP BY 1, 2
"""

FEED_FETCH_STATUS_DAILY_SQL = """
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, http_status, count(*) AS responses,
       count(*) FILTER (WHERE body IS NULL) AS null_bodies, count(DISTINCT material) AS materials
FROM feed_responses GROUP BY 1, 2
"""

FEED_FETCH_RETRY_PLAN_SQL = """
WITH n AS (
  SELECT material, request_date, count(*) AS attempts,
         arg_max_null(http_status, (fetched_at, response_id)) AS last_status,
         max(fetched_at) AS last_fetched_at,
         arg_max_null(body, (fetched_at, response_id)) AS body
  FROM feed_responses WHERE material IN ('GOLD', 'SILVER') GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN last_status <> 200 THEN 'http_error'
                     WHEN body IS NULL THEN 'no_body'
                     WHEN NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.dataset.data') = 'ARRAY' END, false)
                       THEN 'bad_envelope' END AS failure FROM n)
SELECT material, request_date, strftime(request_date, '%Y%m%d') AS date_key, attempts, last_status, last_fetched_at, failure
FROM c WHERE failure IS NOT NULL
"""

_RUN_DATE_SQL = """
run AS (SELECT max(request_date) AS run_date FROM feed_responses
        WHERE material IN ('GOLD', 'SILVER') AND isodow(request_date) <= 5)"""

DAILY_FEED_RUN_SQL = FEED_OUTCOMES_SQL.replace("WITH resp AS", "WITH" + _RUN_DATE_SQL + ",\nresp AS") + """
, pick AS (
  SELECT material, arg_max_null(response_id, (fetched_at, response_id)) AS response_id
  FROM feed_responses, run WHERE request_date = run.run_date AND material IN ('GOLD', 'SILVER') GROUP BY 1)
SELECT o.response_id, o.material, o.row_index, o.price_date, o.value1, o.value2
FROM outcomes o JOIN pick USING (response_id) WHERE o.outcome = 'accepted'
"""

_SPAN_SQL = """
span AS (SELECT min(request_date) AS lo, max(request_date) AS hi FROM feed_responses WHERE material IN ('GOLD', 'SILVER')),
req AS (SELECT m.material, CAST(d AS DATE) AS request_date
        FROM (SELECT unnest(['GOLD', 'SILVER']) AS material) m, span,
             unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS t(d)
        WHERE isodow(d) <= 5)"""

FEED_REQUEST_CALENDAR_SQL = "WITH" + _SPAN_SQL + """
SELECT material, request_date, strftime(request_date, '%Y%m%d') AS date_key FROM req
"""

PRICE_FEED_CATCHUP_SQL = FEED_OUTCOMES_SQL.replace("WITH resp AS", "WITH" + _SPAN_SQL + ",\nresp AS") + """
, done AS (SELECT DISTINCT material, price_date FROM outcomes WHERE outcome = 'accepted'),
att AS (SELECT material, request_date, count(*) AS attempts FROM feed_responses GROUP BY 1, 2)
SELECT r.material, r.request_date, strftime(r.request_date, '%Y%m%d') AS date_key, coalesce(a.attempts, 0) AS attempts
FROM req r LEFT JOIN att a USING (material, request_date)
WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.material = r.material AND done.price_date = r.request_date)
"""


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses")


# ---------------------------------------------------------------- request calendar


def request_calendar(metals: DataFrame, start: dt.date | None, end: dt.date | None,
                     materials: Sequence[str] = DEFAULT_MATERIALS) -> DataFrame:
    """One request per material and Monday-to-Friday date in [start, end]; no holidays. Without
    either date there are none.

    Fails for a start after the end or a material missing from ``metals``.
    """
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")
    known = {r["material"] for r in metals.select("material").where(F.col("material").isin(list(materials))).collect()}
    missing = [m for m in materials if m not in known]
    if missing:
        raise ValueError(f"unknown materials: {missing}")
    wanted = metals.where(F.col("material").isin(list(materials))).select("material")
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (
        wanted.select("material", days.alias("request_date"))
        .where(F.weekday("request_date") < 5)
        .withColumn("date_key", F.date_format("request_date", "yyyyMMdd"))
    )


FEED_COVERAGE_MONTHLY_SQL = FEED_OUTCOMES_SQL + """
, bounds AS (SELECT material, min(request_date) AS lo, max(request_date) AS hi FROM feed_responses
             WHERE material IN ('GOLD', 'SILVER') GROUP BY 1),
days AS (SELECT material, CAST(d AS DATE) AS day FROM bounds, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)
         WHERE isodow(d) <= 5),
priced AS (SELECT DISTINCT material, price_date AS day FROM outcomes WHERE outcome = 'accepted' AND material IN ('GOLD', 'SILVER'))
SELECT d.material, strftime(d.day, '%Y-%m') AS month, count(*) AS weekdays, count(p.day) AS priced_weekdays,
       count(p.day) / count(*) AS coverage
FROM days d LEFT JOIN priced p ON p.material = d.material AND p.day = d.day GROUP BY 1, 2
"""


def _feed_span(responses: DataFrame, materials: Sequence[str]) -> tuple[dt.date, dt.date]:
    row = OF.select_materials(responses, materials).agg(F.min("request_date"), F.max("request_date")).first()
    return row[0], row[1]


def feed_request_calendar(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
                          materials: Sequence[str] = DEFAULT_MATERIALS) -> DataFrame:
    """Weekday feed requests per material; the range defaults to the span of saved responses."""
    if start is None or end is None:
        lo, hi = _feed_span(_responses(spark, root), materials)
        start, end = start or lo, end or hi
    return request_calendar(read_table(spark, root, "metals"), start, end, materials)


def feed_fetch(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
               materials: Sequence[str] = DEFAULT_MATERIALS, fetcher: Fetcher = http_fetch, api_key: str = "",
               parallelism: int = 8, into: str | None = None) -> DataFrame:
    """Fetch every weekday of the range for each material from the price service and save the
    raw responses, also to table ``feed_responses`` of warehouse ``into``; returns them."""
    requests = feed_request_calendar(spark, root, start, end, materials)
    saved = run_folder(spark, "feed_fetch")
    fetch_feed(requests, api_key=api_key, fetcher=fetcher, parallelism=parallelism).write.parquet(saved)
    responses = spark.read.parquet(saved)
    if into:
        ParquetWarehouse(spark, into).append("feed_responses", responses)
    return responses


FEED_TABLE_QUERY_SQL = FEED_OUTCOMES_SQL + """
, pick AS (SELECT material, request_date, arg_max_null(response_id, (fetched_at, response_id)) AS response_id FROM feed_responses
           WHERE material IN ('GOLD', 'SILVER') AND isodow(request_date) <= 5 GROUP BY 1, 2)
SELECT o.material, o.request_date, o.row_index, o.price_date, o.value1, o.value2
FROM outcomes o JOIN pick USING (response_id) WHERE o.outcome = 'accepted'
"""


def feed_table(spark: SparkSession, start: dt.date, end: dt.date, fetcher: Fetcher = http_fetch, api_key: str = "") -> DataFrame:
    """The price service's answers for all materials and weekdays of the range as price rows:
    ``material, request_date, row_index, price_date, value1, value2``. Filters on the first two columns
    reduce the requests that a query sends; refused rows and bodies give no row."""
    spark.conf.set(PUSHDOWN_CONF, "true")
    spark.dataSource.register(price_feed(fetcher, api_key=api_key))
    known = ",".join(spec.material for spec in PRICE_TABLES)
    answers = spark.read.format("price_feed").options(start=str(start), end=str(end), materials=known).load()
    # Spark keeps the requests of a table's last filtered query for one without any filter; so that none is.
    answers = answers.where(F.col("request_date") >= F.lit(start))
    answers = answers.withColumns({"response_id": F.lit(None).cast("bigint"), "fetched_at": F.lit(None).cast("timestamp")})
    accepted = OF.feed_outcomes(answers, None).where(F.col("outcome") == FF.ACCEPTED)
    return accepted.select("material", "request_date", "row_index", "price_date", "value1", "value2")


def feed_table_query(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
                     materials: Sequence[str] = DEFAULT_MATERIALS, fetcher: Fetcher = http_fetch, api_key: str = "") -> DataFrame:
    """Prices of ``materials`` in a range of days, straight from the price service. The range defaults to
    the days with saved responses; without any there are no rows."""
    if start is None or end is None:
        lo, hi = _feed_span(_responses(spark, root), materials)
        start, end = start or lo, end or hi
    if start is None or end is None:
        return spark.createDataFrame([], "material string, request_date date, row_index int, price_date date, value1 double, value2 double")
    table = feed_table(spark, start, end, fetcher, api_key)
    return table.where(F.col("material").isin(list(materials)) & F.col("request_date").between(F.lit(start), F.lit(end)))


# ---------------------------------------------------------------- ingest


def run_ingest(spark: SparkSession, responses: DataFrame, warehouse: ParquetWarehouse, staging: str,
               materials: Sequence[str] = DEFAULT_MATERIALS) -> DataFrame:
    """Parse responses once, stage the outcomes, append accepted rows to each material's
    warehouse table and rejects to ``feed_quarantine``. Returns the staged accepted rows.

    Raw responses are only read, so a rerun replays them and appends the rows again
    (the tables are append-only, as the reports expect).
    """
    unknown = set(materials) - {spec.material for spec in PRICE_TABLES}
    if unknown:
        raise ValueError(f"no price table for {', '.join(sorted(unknown))}")
    OF.feed_outcomes(responses, materials).write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    accepted = staged.where(F.col("outcome") == FF.ACCEPTED)
    for spec in PRICE_TABLES:
        if spec.material not in materials:
            continue
        cols = ("usd_am", "usd_pm") if spec.material == "GOLD" else ("usd", "alt_price")
        warehouse.append(
            spec.table,
            accepted.where(F.col("material") == spec.material).select(
                F.col("price_date").alias("date"), F.col("value1").alias(cols[0]), F.col("value2").alias(cols[1])
            ),
        )
    warehouse.append("feed_quarantine", OF.rejected_rows(staged))
    return OF.accepted_rows(staged)


def price_feed_ingest(spark: SparkSession, root: str, materials: Sequence[str] = DEFAULT_MATERIALS,
                      into: str | None = None) -> DataFrame:
    """Append every saved response's rows to warehouse ``into`` (again, if it is run again) and
    return the accepted rows."""
    wh = ParquetWarehouse(spark, job_folder(spark, "warehouse", into))
    return run_ingest(spark, _responses(spark, root), wh, run_folder(spark, "feed_staged"), materials)


def feed_rejects(spark: SparkSession, root: str, materials: Sequence[str] = DEFAULT_MATERIALS) -> DataFrame:
    """Every refused data row or response, with the first reason that applies."""
    return OF.rejected_rows(OF.feed_outcomes(_responses(spark, root), materials))


def feed_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Data-row outcomes per material and request month, over every material."""
    return OF.reject_summary(OF.feed_outcomes(_responses(spark, root), None))


def feed_request_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows dated on a day other than the day requested."""
    return OF.request_mismatch(OF.feed_outcomes(_responses(spark, root), None))


def feed_latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Newest saved response per material and requested day."""
    return OF.latest_responses(_responses(spark, root))


def feed_fetch_retry_plan(spark: SparkSession, root: str, materials: Sequence[str] = DEFAULT_MATERIALS) -> DataFrame:
    """Material-days whose newest saved response failed, to be fetched again."""
    return OF.retry_plan(_responses(spark, root), materials)


def feed_fetch_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Responses per UTC fetch day and HTTP status."""
    return OF.fetch_status_daily(_responses(spark, root))


FEED_FORMAT_DRIFT_SQL = r"""
WITH resp AS (SELECT material, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS month, body FROM feed_responses
              WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.dataset.data') = 'ARRAY' END, false)),
elems AS (SELECT material, month, unnest(CAST(json_extract(body, '$.dataset.data') AS JSON[])) AS r FROM resp),
pos AS (SELECT material, month, r, unnest(range(CAST(json_array_length(r) AS BIGINT))) AS position FROM elems WHERE json_type(r) = 'ARRAY'),
vals AS (SELECT material, month, CAST(position AS INTEGER) AS position, json_type(r, '$[' || position || ']') AS t,
                json_extract_string(r, '$[' || position || ']') AS v FROM pos),
k AS (SELECT material, month, position, count(*) AS n,
             CASE WHEN t IS NULL OR t = 'NULL' THEN 'null' WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t IN ('ARRAY', 'OBJECT') THEN 'nested'
                  WHEN t <> 'VARCHAR' THEN 'number'
                  WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL THEN 'date'
                  WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text'
                  ELSE 'text' END AS kind FROM vals GROUP BY ALL),
m AS (SELECT material, month, lag(month) OVER (PARTITION BY material ORDER BY month) AS prev FROM (SELECT DISTINCT material, month FROM k)),
g AS (SELECT DISTINCT m.material, m.month, m.prev, k.position, k.kind FROM m JOIN k ON k.material = m.material AND k.month IN (m.month, m.prev))
SELECT g.material, g.month, g.position, g.kind, coalesce(a.n, 0) AS occurrences,
       CASE WHEN b.n IS NULL THEN 'new' WHEN a.n IS NULL THEN 'gone' ELSE 'same' END AS change
FROM g LEFT JOIN k a ON a.material = g.material AND a.month = g.month AND a.position = g.position AND a.kind = g.kind
       LEFT JOIN k b ON b.material = g.material AND b.month = g.prev AND b.position = g.position AND b.kind = g.kind
"""


def feed_format_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which kinds of value stood at each position of the feed's data rows in each month, and what
    changed since the month before."""
    return OF.format_changes(OF.value_kinds(_responses(spark, root)))


def ingest_to_report(spark: SparkSession, root: str, materials: Sequence[str] = DEFAULT_MATERIALS) -> DataFrame:
    """Yearly maxima per material straight from raw responses."""
    accepted = OF.accepted_rows(OF.feed_outcomes(_responses(spark, root), materials))
    prices = OF.report_prices(accepted, read_table(spark, root, "metals"))
    return (
        prices.groupBy("material", year_prefix("price_date").alias("year"))
        .agg(F.max("price").alias("max_price"))
        .orderBy(F.col("material").asc(), F.col("year").desc_nulls_last())
    )


# ---------------------------------------------------------------- keyed merge


def merge_latest(table: VersionedTable, accepted_with_fetch: DataFrame) -> int:
    """Merge accepted rows into the keyed price table and commit a new version.

    Existing rows compete with the new ones under the same newest-fetch rule, so keys gain
    rows, change winner, or stay as they were; merging the same input twice changes
    nothing. The table holds one row per material and date, so its size follows the
    calendar and a full rewrite per merge stays cheap.
    """
    cols = ["material", "price_date", "value1", "value2", "response_id", "fetched_at", "row_index"]
    candidates = accepted_with_fetch.select(*cols)
    if table.current() is not None:
        candidates = table.read().select(*cols).unionByName(candidates)
    return table.write(OF.upsert_latest(candidates))


def price_upsert_latest(spark: SparkSession, root: str, materials: Sequence[str] = DEFAULT_MATERIALS,
                        into: str | None = None) -> DataFrame:
    """Merge every accepted feed row into the keyed table kept in ``into`` (newest fetch wins)
    and return it."""
    outcomes = OF.feed_outcomes(_responses(spark, root), materials).where(F.col("outcome") == FF.ACCEPTED)
    table = VersionedTable(spark, job_folder(spark, "price_upsert_latest", into))
    merge_latest(table, outcomes)
    return table.read().select("material", "price_date", "value1", "value2", "response_id")


# ---------------------------------------------------------------- catch-up and daily run


def catchup_requests(requests: DataFrame, responses: DataFrame, materials: Sequence[str]) -> DataFrame:
    """Requests without an accepted row dated on their own day, with fetch attempts."""
    accepted = OF.accepted_rows(OF.feed_outcomes(responses, materials))
    done = accepted.select("material", F.col("price_date").alias("request_date")).distinct()
    attempts = OF.select_materials(responses, materials).groupBy("material", "request_date").agg(F.count("*").alias("attempts"))
    return (
        requests.join(done, ["material", "request_date"], "left_anti")
        .join(attempts, ["material", "request_date"], "left")
        .select("material", "request_date", "date_key", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )


def feed_coverage_monthly(spark: SparkSession, root: str, materials: Sequence[str] = DEFAULT_MATERIALS) -> DataFrame:
    """Per material and month: Monday-to-Friday days between the material's first and last
    requested day, how many carry an accepted price dated that day, and the share."""
    responses = OF.select_materials(_responses(spark, root), materials)
    bounds = responses.groupBy("material").agg(F.min("request_date").alias("lo"), F.max("request_date").alias("hi"))
    days = bounds.select("material", F.explode(F.sequence("lo", "hi")).alias("day")).where(F.weekday("day") < 5)
    priced = (
        OF.accepted_rows(OF.feed_outcomes(responses, materials))
        .select("material", F.col("price_date").alias("day"), F.lit(True).alias("priced"))
        .distinct()
    )
    return (
        days.join(priced, ["material", "day"], "left")
        .groupBy("material", F.date_format("day", "yyyy-MM").alias("month"))
        .agg(F.count("*").alias("weekdays"), F.count("priced").alias("priced_weekdays"))
        .withColumn("coverage", F.col("priced_weekdays") / F.col("weekdays"))
    )


def price_feed_catchup(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
                       materials: Sequence[str] = DEFAULT_MATERIALS) -> DataFrame:
    """Weekday requests in range still lacking an accepted price for their day."""
    responses = _responses(spark, root)
    if start is None or end is None:
        lo, hi = _feed_span(responses, materials)
        start, end = start or lo, end or hi
    requests = request_calendar(read_table(spark, root, "metals"), start, end, materials)
    return catchup_requests(requests, responses, materials)


def run_daily_feed(spark: SparkSession, responses: DataFrame, run_date: dt.date | None, warehouse: ParquetWarehouse,
                   staging: str, materials: Sequence[str] = DEFAULT_MATERIALS) -> DataFrame:
    """The scheduled weekday run: load ``run_date`` (None: no day) from its newest saved responses."""
    if run_date is None or run_date.weekday() >= 5:
        return OF.accepted_rows(OF.feed_outcomes(responses.where(F.lit(False)), materials))
    day = OF.select_materials(responses, materials).where(F.col("request_date") == F.lit(run_date))
    newest = day.groupBy("material").agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    return run_ingest(spark, day.join(newest, ["material", "response_id"], "left_semi"), warehouse, staging, materials)


def daily_feed_run(spark: SparkSession, root: str, run_date: dt.date | None = None,
                   materials: Sequence[str] = DEFAULT_MATERIALS, into: str | None = None) -> DataFrame:
    """Append one day's prices to warehouse ``into``; ``run_date`` defaults to the latest
    weekday with a saved response."""
    responses = _responses(spark, root)
    if run_date is None:
        run_date = (
            OF.select_materials(responses, materials).where(F.weekday("request_date") < 5).agg(F.max("request_date")).first()[0]
        )
    wh = ParquetWarehouse(spark, job_folder(spark, "warehouse", into))
    return run_daily_feed(spark, responses, run_date, wh, run_folder(spark, "feed_staged"), materials)


# ---------------------------------------------------------------- compaction


def compact_table(spark: SparkSession, rows: DataFrame, target: VersionedTable) -> DataFrame:
    """Write the distinct rows of ``rows`` (with their ``copies``) as a new version of
    ``target`` and return that version. Grouping treats nulls as equal and NaN as equal
    to NaN, and the aggregate combines copies map-side before the shuffle."""
    cols = rows.columns
    target.write(rows.groupBy(*cols).agg(F.count("*").alias("copies")))
    return target.read()


def price_table_compaction(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Compact both price tables into new versions in ``into``; ``reports.report_from_table``
    takes the current version of each (``VersionedTable(spark, f"{into}/gold_prices").read()``)."""
    folder = job_folder(spark, "price_table_compaction", into)
    parts = []
    for spec in PRICE_TABLES:
        a, b = ("usd_am", "usd_pm") if spec.material == "GOLD" else ("usd", "alt_price")
        out = compact_table(spark, read_table(spark, root, spec.table).select("date", a, b), VersionedTable(spark, f"{folder}/{spec.table}"))
        parts.append(out.select(F.lit(spec.material).alias("material"), "date", F.col(a).alias("price_a"), F.col(b).alias("price_b"), "copies"))
    return parts[0].unionByName(parts[1])
