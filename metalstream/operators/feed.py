"""Feed-response operators: flatten, validate, pick, merge and summarise.

``feed_outcomes`` is the single parse of the raw bodies; everything else reads its
columns. Callers that feed several sinks should write its result once (see
``plans.feed.run_ingest``) rather than parse again per sink: fetching and parsing are the
expensive steps and JSON bodies reach tens of kilobytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.functions import feed as FF
from metalstream.functions.calendar import month_text, utc_date, utc_month
from metalstream.functions.numbers import parse_plain_decimal

OUTCOME_COLUMNS = [
    "response_id",
    "material",
    "request_date",
    "fetched_at",
    "row_index",
    "outcome",
    "price_date",
    "value1",
    "value2",
]

ACCEPTED_COLUMNS = ["response_id", "material", "row_index", "price_date", "value1", "value2"]
REJECT_COLUMNS = ["response_id", "material", "request_date", "row_index", "reason"]


def select_materials(responses: DataFrame, materials: Sequence[str] | None) -> DataFrame:
    """Keep responses of ``materials`` (exact match); ``None`` keeps every material."""
    if materials is None:
        return responses
    return responses.where(F.col("material").isin(list(materials)))


def feed_outcomes(responses: DataFrame, materials: Sequence[str] | None = ("GOLD", "SILVER")) -> DataFrame:
    """One row per data row of each response, plus one row per bad envelope.

    ``row_index`` is the 0-based position in ``dataset.data`` (null for bad_envelope);
    ``outcome`` is accepted or the first reject reason; the typed values are set for
    accepted rows only. An empty ``data`` array yields no rows.
    """
    picked = select_materials(responses, materials).select("response_id", "material", "request_date", "fetched_at", "body")
    parsed = picked.select(
        "response_id", "material", "request_date", "fetched_at", FF.envelope_values(F.col("body")).alias("raw")
    )
    with_values = parsed.select(
        "response_id",
        "material",
        "request_date",
        "fetched_at",
        F.col("raw").isNotNull().alias("envelope_ok"),
        F.posexplode_outer("raw").alias("row_index", "vals"),
    ).where(~(F.col("envelope_ok") & F.col("row_index").isNull()))
    outcome = F.when(~F.col("envelope_ok"), F.lit(FF.BAD_ENVELOPE)).otherwise(FF.row_outcome(F.col("vals")))
    ok = F.col("outcome") == FF.ACCEPTED
    return (
        with_values.withColumn("outcome", outcome)
        .select(
            "response_id",
            "material",
            "request_date",
            "fetched_at",
            F.col("row_index").cast("int").alias("row_index"),
            "outcome",
            F.when(ok, FF.strict_date(F.get("vals", 0))).alias("price_date"),
            F.when(ok, parse_plain_decimal(F.get("vals", 1))).alias("value1"),
            F.when(ok, parse_plain_decimal(F.get("vals", 2))).alias("value2"),
        )
    )


def accepted_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == FF.ACCEPTED).select(*ACCEPTED_COLUMNS)


def rejected_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") != FF.ACCEPTED).select(
        "response_id", "material", "request_date", "row_index", F.col("outcome").alias("reason")
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Newest response per (material, request_date): latest fetched_at, then larger
    response_id. A grouped ``max_by`` (partial aggregation per task), not a window, so a
    day fetched thousands of times costs no more than any other."""
    newest = F.max_by(
        F.struct("response_id", "fetched_at", "http_status"), F.struct("fetched_at", "response_id")
    )
    return (
        responses.groupBy("material", "request_date")
        .agg(newest.alias("n"), F.count("*").alias("fetches"))
        .select("material", "request_date", "n.response_id", "n.fetched_at", "n.http_status", "fetches")
    )


def upsert_latest(accepted_with_fetch: DataFrame) -> DataFrame:
    """One row per (material, price_date): the accepted row of the newest fetch (latest
    fetched_at, then larger response_id, then smaller row_index).

    The winner is a pure function of the candidate set, so merging the same rows again, or
    in any order, yields the same table. Input needs ``fetched_at`` besides the accepted
    columns; output keeps it (and ``row_index``) so later merges can compare."""
    order = F.struct("fetched_at", "response_id", (-F.col("row_index")).alias("neg_row"))
    best = F.max_by(F.struct("value1", "value2", "response_id", "fetched_at", "row_index"), order)
    return (
        accepted_with_fetch.groupBy("material", "price_date")
        .agg(best.alias("b"))
        .select("material", "price_date", "b.value1", "b.value2", "b.response_id", "b.fetched_at", "b.row_index")
    )


def request_mismatch(outcomes: DataFrame) -> DataFrame:
    return outcomes.where((F.col("outcome") == FF.ACCEPTED) & (F.col("price_date") != F.col("request_date"))).select(
        "response_id",
        "row_index",
        "material",
        "request_date",
        "price_date",
        F.datediff("price_date", "request_date").alias("days_off"),
    )


def reject_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("material", month_text("request_date").alias("month"), "outcome").agg(F.count("*").alias("rows"))


def fetch_status_daily(responses: DataFrame) -> DataFrame:
    return responses.groupBy(utc_date("fetched_at").alias("fetch_day"), "http_status").agg(
        F.count("*").alias("responses"),
        F.count(F.when(F.col("body").isNull(), 1)).alias("null_bodies"),
        F.count_distinct("material").alias("materials"),
    )


def report_prices(accepted: DataFrame, metals: DataFrame) -> DataFrame:
    """``material, price_date, price``: the value at each material's report position.

    ``metals`` is the per-material settings table (one row per material), broadcast
    because its size is fixed by the number of materials, not by data volume."""
    settings = F.broadcast(metals.select("material", "report_position"))
    price = F.when(F.col("report_position") == 1, F.col("value1")).when(F.col("report_position") == 2, F.col("value2"))
    return accepted.join(settings, "material").select("material", "price_date", price.alias("price"))


def retry_plan(responses: DataFrame, materials: Sequence[str] | None = ("GOLD", "SILVER")) -> DataFrame:
    """Requests whose newest response failed, with why: ``http_error`` (status other than
    200, including 0 for no response), ``no_body`` or ``bad_envelope``. One grouped
    ``max_by`` picks the newest response, so heavily re-fetched days cost nothing extra."""
    newest = F.max_by(F.struct("response_id", "fetched_at", "http_status", "body"), F.struct("fetched_at", "response_id"))
    last = (
        select_materials(responses, materials)
        .groupBy("material", "request_date")
        .agg(newest.alias("n"), F.count("*").alias("attempts"))
        .select("material", "request_date", "attempts", "n.*")
    )
    failure = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(FF.envelope_rows(F.col("body")).isNull(), F.lit("bad_envelope"))
    )
    return last.withColumn("failure", failure).where(F.col("failure").isNotNull()).select(
        "material",
        "request_date",
        F.date_format("request_date", "yyyyMMdd").alias("date_key"),
        "attempts",
        F.col("http_status").alias("last_status"),
        F.col("fetched_at").alias("last_fetched_at"),
        "failure",
    )


def value_kinds(responses: DataFrame) -> DataFrame:
    """``material, month, position, kind, occurrences``: what stands at each position of the feed's data rows.

    Bodies are read as variants, which keep the type that each value has in JSON. Text is told apart
    further: a calendar date, a number that the ingest accepts, or any other."""
    data = F.try_variant_get(F.try_parse_json(F.when(FF.envelope_rows(F.col("body")).isNotNull(), F.col("body"))), "$.dataset.data", "array<variant>")
    rows = responses.select("material", utc_month("fetched_at").alias("month"), F.explode(data).alias("row"))
    rows = rows.where(F.schema_of_variant("row").startswith("ARRAY"))
    values = rows.select("material", "month", F.posexplode(F.try_variant_get("row", "$", "array<variant>")).alias("position", "value"))
    kind, text = F.schema_of_variant("value"), F.try_variant_get("value", "$", "string")
    name = (
        F.when(F.col("value").isNull() | F.is_variant_null("value"), "null")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), "nested")
        .when(kind != "STRING", "number")
        .when(FF.strict_date(text).isNotNull(), "date")
        .when(parse_plain_decimal(text).isNotNull(), "numeric_text")
        .otherwise("text")
    )
    return values.groupBy("material", "month", "position", name.alias("kind")).agg(F.count("*").alias("occurrences"))


def format_changes(kinds: DataFrame) -> DataFrame:
    """``kinds`` with what became of each since the material's previous month: ``new``, ``gone`` (no
    occurrences) or ``same``. Months without values are passed over."""
    following = F.lead("month").over(Window.partitionBy("material").orderBy("month"))
    months = kinds.select("material", "month").distinct().withColumn("next", following)
    own = kinds.withColumn("before", F.lit(0))
    carried = kinds.join(months, ["material", "month"]).where("next is not null")
    carried = carried.select("material", F.col("next").alias("month"), "position", "kind", F.lit(0).alias("occurrences"), F.lit(1).alias("before"))
    both = own.unionByName(carried).groupBy("material", "month", "position", "kind").agg(F.sum("occurrences").alias("occurrences"), F.max("before").alias("before"))
    change = F.when(F.col("before") == 0, "new").when(F.col("occurrences") == 0, "gone").otherwise("same")
    return both.withColumn("change", change).drop("before")


def needed_responses(responses: DataFrame) -> DataFrame:
    """``response_id`` of all responses that must be kept: the newest of each request, and the newest that
    holds an accepted row with its date and values. Grouping takes 0 and -0 as equal."""
    newest = F.max(F.struct("fetched_at", "response_id")).alias("newest")
    rows = feed_outcomes(responses, None).where(F.col("outcome") == FF.ACCEPTED)
    holders = rows.groupBy("material", "price_date", "value1", "value2").agg(newest)
    latest = responses.groupBy("material", "request_date").agg(newest)
    return holders.select("newest.response_id").unionByName(latest.select("newest.response_id")).distinct()
