"""Yearly maximum price reports.

The year is the first four characters of the date written yyyy-MM-dd, kept as text, and a
null date forms its own group. Null and NaN prices are ignored, so a year whose prices
are all missing reports a null maximum. The plan is scan -> partial aggregate -> exchange
on year -> final aggregate -> sort: the shuffle carries at most one row per year per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.functions.calendar import utc_date, year_prefix
from metalstream.functions.numbers import usable_price
from metalstream.operators.sequences import with_running_max


def yearly_max(prices: DataFrame, price_col: str, date_col: str = "date") -> DataFrame:
    """``year STRING, max_price DOUBLE``, newest year first, the null year last."""
    return (
        prices.select(year_prefix(date_col).alias("year"), usable_price(price_col).alias("price"))
        .groupBy("year")
        .agg(F.max("price").alias("max_price"))
        .orderBy(F.col("year").desc_nulls_last())
    )


def yearly_max_sql(view: str, price_col: str, date_col: str = "date") -> str:
    """The same report as Spark SQL over a named view."""
    return (
        f"SELECT left(CAST({date_col} AS STRING), 4) AS year, "
        f"MAX(CASE WHEN isnan({price_col}) THEN NULL ELSE {price_col} END) AS max_price "
        f"FROM {view} GROUP BY left(CAST({date_col} AS STRING), 4) "
        f"ORDER BY year DESC NULLS LAST"
    )


def yearly_max_by_material(material_prices: DataFrame) -> DataFrame:
    """``material, year, max_price`` over rows ``material, date, price``.

    Ordered by material, then year descending with the null year last.
    """
    return (
        material_prices.select("material", year_prefix("date").alias("year"), usable_price("price").alias("price"))
        .groupBy("material", "year")
        .agg(F.max("price").alias("max_price"))
        .orderBy(F.col("material").asc(), F.col("year").desc_nulls_last())
    )


def report_versions(loads: DataFrame) -> DataFrame:
    """What each yearly report once showed: ``material, changed_at, year, shown_price, current_price``.

    ``loads`` are ``material, date, price, loaded_at``. A report changes when a load adds a year or a
    higher price; for every such moment there is a row for each year whose price then differed
    from today's, or one with null columns if none did. Loads are first reduced to one row per
    run and year, so the size follows the number of price records, not of loaded rows."""
    year, run = Window.partitionBy("material", "year").orderBy("loaded_at"), ["material", "year", "loaded_at"]
    runs = loads.select("material", F.coalesce(year_prefix("date"), F.lit("")).alias("year"), "loaded_at", usable_price("price").alias("price"))
    so_far = runs.groupBy(*run).agg(F.max("price").alias("price")).withColumn("price", F.max("price").over(year))
    new = F.lag("loaded_at").over(year).isNull() | ~F.lag("price").over(year).eqNullSafe(F.col("price"))
    steps = so_far.withColumn("new", new).where("new").select(*run, "price")
    current = steps.groupBy("material", "year").agg(F.max_by("price", "loaded_at").alias("current_price"))
    moments = steps.select("material", F.col("loaded_at").alias("changed_at")).distinct()
    known = steps.select("material", "year", F.col("loaded_at").alias("changed_at"), F.struct("price").alias("step"))
    shown = F.last("step", ignorenulls=True).over(Window.partitionBy("material", "year").orderBy("changed_at"))
    states = moments.join(current, "material").join(known, ["material", "year", "changed_at"], "left").withColumn("shown", shown)
    stale = states.where(F.col("shown").isNotNull() & ~F.col("shown.price").eqNullSafe(F.col("current_price")))
    return moments.join(stale.select("material", "changed_at", "year", F.col("shown.price").alias("shown_price"), "current_price"), ["material", "changed_at"], "left")


def stale_answers(requests: DataFrame, loads: DataFrame) -> DataFrame:
    """The years of each answered report whose price has changed since the answer.

    ``requests`` are ``message_id, author_id, channel_id, answered_at, material``. Each is matched with
    the last change of its report before it by a running maximum over answers and changes together,
    which is cut by day, so that a report asked for by everyone loads no single task."""
    versions = report_versions(loads).checkpoint()
    columns = ["message_id", "author_id", "channel_id"]
    changes = versions.select("material", F.col("changed_at").alias("at"), F.col("changed_at")).distinct()
    events = requests.withColumnRenamed("answered_at", "at").unionByName(changes, allowMissingColumns=True)
    # At equal times a change comes first: the answer already shows it.
    order = events.withColumn("is_answer", F.col("changed_at").isNull())
    found = with_running_max(order, ["material"], ["at", "is_answer"], "changed_at", utc_date("at"), "version")
    asked = found.where("is_answer and version is not null").select(*columns, F.col("at").alias("answered_at"), "material", F.col("version").alias("changed_at"))
    stale = versions.where(F.col("year").isNotNull())
    return asked.join(stale, ["material", "changed_at"]).select(
        *columns, "answered_at", "material", F.when(F.col("year") != "", F.col("year")).alias("year"), "shown_price", "current_price")
