"""Price-table operators: choosing the reported price of each material, daily series, and
analytics over those series.

A *daily series* holds, per material and date, the largest usable price of that date. Its
size is bounded by the calendar (about 261 weekdays a year per material) and not by the
volume of appended rows, so per-material window functions over it stay small however
large the warehouse tables grow; the expensive step, collapsing raw rows to one price per
date, is a partial-then-final hash aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.functions.calendar import month_text
from metalstream.functions.numbers import usable_price


@dataclass(frozen=True)
class PriceTable:
    """Where a material's prices live and which columns hold them; ``value_columns`` in the feed's order."""

    material: str
    table: str
    report_column: str
    other_column: str
    value_columns: tuple[str, str]


# The reported column of each material's warehouse table: GOLD reports its afternoon
# (usd_pm) price, SILVER its usd price.
PRICE_TABLES = (
    PriceTable("GOLD", "gold_prices", "usd_pm", "usd_am", ("usd_am", "usd_pm")),
    PriceTable("SILVER", "silver_prices", "usd", "alt_price", ("usd", "alt_price")),
)


def material_prices(tables: dict[str, DataFrame], specs=PRICE_TABLES) -> DataFrame:
    """Union of ``material, date, price`` rows, one per warehouse row, the price being the
    material's reported column (NaN kept; use ``usable_price`` to drop it)."""
    parts = [
        tables[s.table].select(F.lit(s.material).alias("material"), F.col("date"), F.col(s.report_column).cast("double").alias("price"))
        for s in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_material_prices(spark: SparkSession, root: str, specs=PRICE_TABLES) -> DataFrame:
    from metalstream.sources.tables import read_table

    return material_prices({s.table: read_table(spark, root, s.table) for s in specs}, specs)


def daily_series(rows: DataFrame) -> DataFrame:
    """``material, date, price``: the largest non-null, non-NaN price of each dated day."""
    return (
        rows.where(F.col("date").isNotNull())
        .select("material", "date", usable_price("price").alias("price"))
        .where(F.col("price").isNotNull())
        .groupBy("material", "date")
        .agg(F.max("price").alias("price"))
    )


def _by_date(partition: str = "material") -> Window:
    return Window.partitionBy(partition).orderBy("date")


def daily_returns(series: DataFrame) -> DataFrame:
    w = _by_date()
    return (
        series.select(
            "material",
            "date",
            F.lag("date").over(w).alias("prev_date"),
            "price",
            F.lag("price").over(w).alias("prev_price"),
        )
        .where(F.col("prev_date").isNotNull())
        .withColumn("pct_change", F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1))
    )


def moving_average(series: DataFrame, n: int = 20) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    w = _by_date().rowsBetween(-(n - 1), 0)
    return series.select(
        "material",
        "date",
        "price",
        F.count("price").over(w).cast("int").alias("points"),
        F.avg("price").over(w).alias("moving_avg"),
    )


def rolling_volatility(series: DataFrame, w: int = 21) -> DataFrame:
    """Sample standard deviation of the last ``w`` log returns, on dates ending ``w`` returns."""
    if w < 2:
        raise ValueError("w must be at least 2")
    by_date = _by_date()
    returns = (
        series.where(F.col("price") > 0)
        .select("material", "date", F.ln(F.col("price") / F.lag("price").over(by_date)).alias("r"))
        .where(F.col("r").isNotNull())
    )
    win = _by_date().rowsBetween(-(w - 1), 0)
    return (
        returns.select("material", "date", F.count("r").over(win).alias("n"), F.stddev_samp("r").over(win).alias("volatility"))
        .where(F.col("n") == w)
        .drop("n")
    )


def running_all_time_high(series: DataFrame) -> DataFrame:
    w = _by_date()
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    return series.select(
        "material",
        "date",
        "price",
        F.max("price").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("all_time_high"),
        F.coalesce(F.col("price") > F.max("price").over(prior), F.lit(True)).alias("new_high"),
    )


def max_drawdown_yearly(series: DataFrame) -> DataFrame:
    s = series.where(F.col("price") > 0).withColumn("year", F.year("date"))
    w = Window.partitionBy("material", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        s.withColumn("peak", F.max("price").over(w))
        .groupBy("material", "year")
        .agg(F.max(1 - F.col("price") / F.col("peak")).alias("max_drawdown"))
    )


def price_jumps(series: DataFrame, threshold: float = 0.5) -> DataFrame:
    return (
        daily_returns(series)
        .where((F.col("prev_price") > 0) & (F.abs(F.col("price") / F.col("prev_price") - 1) > threshold))
        .select("material", "date", "price", "prev_date", "prev_price", (F.col("price") / F.col("prev_price")).alias("ratio"))
    )


def approx_yearly_median(series: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per material and year with ``percentile_approx`` (a mergeable
    quantile sketch: partial sketches per task, merged after the shuffle)."""
    return (
        series.groupBy("material", F.year("date").alias("year"))
        .agg(F.count("*").alias("days"), F.percentile_approx("price", 0.5, accuracy).alias("median_price"))
    )


def monthly_max(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("date").isNotNull())
        .groupBy("material", month_text("date").alias("month"))
        .agg(F.max(usable_price("price")).alias("max_price"), F.count("*").alias("rows"))
    )


def date_conflicts(rows: DataFrame) -> DataFrame:
    p = usable_price("price")
    return (
        rows.where(F.col("date").isNotNull() & p.isNotNull())
        .groupBy("material", "date")
        .agg(
            F.count_distinct("price").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count("*").alias("rows"),
        )
        .where(F.col("distinct_prices") >= 2)
    )


def yearly_max_date(rows: DataFrame) -> DataFrame:
    """Highest price per material and year, the first date it was reached and how many
    distinct dates carry it. Two aggregates joined on (material, year), both small."""
    usable = rows.where(F.col("date").isNotNull()).select("material", "date", usable_price("price").alias("price")).where(F.col("price").isNotNull())
    usable = usable.withColumn("year", F.year("date"))
    best = usable.groupBy("material", "year").agg(F.max("price").alias("max_price"))
    at_max = usable.join(best, ["material", "year"]).where(F.col("price") == F.col("max_price"))
    return at_max.groupBy("material", "year", "max_price").agg(
        F.min("date").alias("max_date"), F.count_distinct("date").alias("days_at_max")
    )


def yearly_price_range(rows: DataFrame) -> DataFrame:
    pairs = (
        rows.where(F.col("date").isNotNull())
        .select("material", "date", usable_price("price").alias("price"))
        .where(F.col("price").isNotNull())
        .distinct()
    )
    return pairs.groupBy("material", F.year("date").alias("year")).agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.count("*").alias("pairs"),
        F.count_distinct("date").alias("days"),
    )


def gold_silver_ratio(series: DataFrame) -> DataFrame:
    gold = series.where(F.col("material") == "GOLD").select("date", F.col("price").alias("gold_usd"))
    silver = series.where(F.col("material") == "SILVER").select("date", F.col("price").alias("silver_usd"))
    return (
        gold.join(silver, "date")
        .where(F.col("silver_usd") > 0)
        .withColumn("ratio", F.col("gold_usd") / F.col("silver_usd"))
    )


def am_pm_spread_yearly(gold: DataFrame) -> DataFrame:
    ok = (
        F.col("date").isNotNull()
        & F.col("usd_am").isNotNull()
        & F.col("usd_pm").isNotNull()
        & ~F.isnan("usd_am")
        & ~F.isnan("usd_pm")
    )
    rows = gold.where(ok).select("date", "usd_am", "usd_pm").distinct()
    spread = F.col("usd_pm") - F.col("usd_am")
    return rows.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("pairs"), F.avg(spread).alias("avg_spread"), F.max(F.abs(spread)).alias("max_abs_spread")
    )


def missing_weekdays(rows: DataFrame) -> DataFrame:
    """Monday-to-Friday dates with no usable price between a material's first and last
    priced day. The calendar is generated per material from its two bounds (a few
    thousand dates), then anti-joined with the priced dates."""
    dated = rows.where(F.col("date").isNotNull())
    priced = dated.where(usable_price("price").isNotNull()).select("material", "date").distinct()
    bounds = priced.groupBy("material").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select("material", F.explode(F.sequence("lo", "hi")).alias("date")).where(F.weekday("date") < 5)
    unpriced = calendar.join(priced, ["material", "date"], "left_anti")
    counts = dated.groupBy("material", "date").agg(F.count("*").alias("rows"))
    return unpriced.join(counts, ["material", "date"], "left").select(
        "material", "date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def trend_fit(series: DataFrame, origin: str = "1990-01-01") -> DataFrame:
    """Ordinary least squares of ln(price) on years since ``origin``, per material.

    Closed form from five sums, so the fit is a single aggregate with map-side combine.
    Sums are taken around per-material means for numerical stability (two aggregates).
    """
    pts = series.where(F.col("price") > 0).select(
        "material",
        (F.datediff(F.col("date"), F.lit(origin).cast("date")) / F.lit(365.25)).alias("x"),
        F.ln("price").alias("y"),
    )
    means = pts.groupBy("material").agg(
        F.count("*").alias("points"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count_distinct("x").alias("nx")
    )
    centred = pts.join(means, "material").select(
        "material", "points", "mx", "my", "nx", (F.col("x") - F.col("mx")).alias("dx"), (F.col("y") - F.col("my")).alias("dy")
    )
    sums = centred.groupBy("material", "points", "mx", "my", "nx").agg(
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    slope = F.col("sxy") / F.col("sxx")
    return sums.where(F.col("nx") >= 2).select(
        "material",
        "points",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).otherwise(F.lit(1.0)).alias("r2"),
    )


def loaded_prices(loads: DataFrame) -> DataFrame:
    """``material, date, price, loaded_at, append_id`` of the load log ``price_loads``: the value that the
    material's report uses. Materials without a price table are left out."""
    first = F.col("material").isin([s.material for s in PRICE_TABLES if s.material != "GOLD"])
    price = F.when(F.col("material") == "GOLD", F.col("value2")).when(first, F.col("value1")).alias("price")
    return loads.where(first | (F.col("material") == "GOLD")).select("material", "date", price, "loaded_at", "append_id")


def revisions(prices: DataFrame) -> DataFrame:
    """The distinct prices of each material and date in the order in which they first appeared.

    ``prices`` are ``material, date, price, loaded_at, append_id``. Rows are reduced to one per distinct
    price before they are ordered, so a date that is loaded very often costs no more than others."""
    known = prices.withColumn("price", usable_price("price")).where("date is not null and price is not null")
    load = F.struct("loaded_at", "append_id")
    each = known.groupBy("material", "date", "price").agg(F.count("*").alias("appends"), F.min(load).alias("first"), F.max(load).alias("last"))
    day = Window.partitionBy("material", "date")
    return each.select(
        "material", "date", F.row_number().over(day.orderBy("first")).alias("revision"), "price", "appends",
        F.col("first.loaded_at").alias("first_loaded_at"), F.col("last.loaded_at").alias("last_loaded_at"),
        (F.col("last") == F.max("last").over(day)).alias("is_current"),
    )


def stored_prices(tables: dict[str, DataFrame]) -> DataFrame:
    """``material, date, value1, value2`` of all rows of the price tables, in the order of the feed's values."""
    parts = [tables[s.table].select(F.lit(s.material).alias("material"), "date", *[F.col(c).alias(f"value{i}") for i, c in enumerate(s.value_columns, 1)])
             for s in PRICE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def reconcile_prices(fed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare two multisets of ``material, date, value1, value2``. Both are counted in one grouping, for
    which null equals null, NaN equals NaN and 0 equals -0."""
    key = ["material", "date", "value1", "value2"]
    both = fed.select(*key, F.lit(1).alias("f"), F.lit(0).alias("s")).unionByName(stored.select(*key, F.lit(0).alias("f"), F.lit(1).alias("s")))
    counts = both.groupBy(*key).agg(F.sum("f").alias("fed"), F.sum("s").alias("stored"))
    over = lambda a, b: F.greatest(F.col(a) - F.col(b), F.lit(0).cast("bigint"))
    return counts.select(*key, "fed", "stored", over("fed", "stored").alias("missing"), over("stored", "fed").alias("unexplained"))


def column_prices(tables: dict[str, DataFrame]) -> DataFrame:
    """``material, price_column, date, price``: every value of the price tables in a row of its own."""
    parts = [tables[s.table].select(F.lit(s.material).alias("material"), F.lit(c).alias("price_column"), "date", F.col(c).alias("price"))
             for s in PRICE_TABLES for c in s.value_columns]
    return reduce(DataFrame.unionByName, parts)


def misplaced_prices(values: DataFrame, days: int = 10, tolerance: float = 0.25) -> DataFrame:
    """Prices that another place of the decimal point brings within ``tolerance`` of their time's level.

    The level of a date is the median of the lowest prices of that date and of ``days`` dates on
    each side, so neither a shifted price nor a date that is loaded often moves it."""
    column = ["material", "price_column"]
    usable = F.col("date").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf"))  # NaN is above infinity
    prices = values.where(usable).groupBy(*column, "date", "price").agg(F.count("*").alias("rows"))
    near = Window.partitionBy(*column).orderBy("date").rowsBetween(-days, days)  # one row per date
    bases = prices.groupBy(*column, "date").agg(F.min("price").alias("base"))
    sorted_bases = F.array_sort(F.collect_list("base").over(near))
    levels = bases.select(*column, "date", sorted_bases.alias("near"))
    levels = levels.select(*column, "date", F.get("near", F.floor((F.size("near") - 1) / 2).cast("int")).alias("level"))
    shift = F.round(F.log10("price") - F.log10("level")).cast("int")
    repaired = F.col("price") / F.pow(F.lit(10.0), "shift")
    found = prices.join(levels, [*column, "date"]).withColumn("shift", shift).withColumn("repaired_price", repaired)
    close = F.abs(F.col("repaired_price") - F.col("level")) <= tolerance * F.col("level")
    return found.where((F.col("shift") != 0) & close).select(*column, "date", "price", "level", "shift", "repaired_price", "rows")


def with_repairs(table: DataFrame, repairs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``table`` with the prices that ``repairs`` names for each of ``columns`` replaced."""
    out = table
    for c in columns:
        own = repairs.where(F.col("price_column") == c).select("date", F.col("price").alias(c), F.col("repaired_price").alias("_repaired"))
        out = out.join(own, ["date", c], "left").withColumn(c, F.coalesce("_repaired", c)).drop("_repaired")
    return out.select(table.columns)
