"""Model jobs over the daily price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metalstream.operators import models as MD
from metalstream.operators.prices import daily_series, read_material_prices


def next_day_price_forecast(spark: SparkSession, root: str, p: int = 5, holdout: float = 0.1) -> DataFrame:
    """Autoregressive next-day price forecast per material with held-out accuracy."""
    return MD.next_day_forecast(spark, daily_series(read_material_prices(spark, root)), p, holdout)


def price_regime_clusters(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Months of each material clustered into ``k`` return/volatility regimes."""
    return MD.price_regimes(MD.monthly_features(daily_series(read_material_prices(spark, root))), k)
