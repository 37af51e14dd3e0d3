import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from metalstream.operators import models as MD


def _series(spark, n=1500, seed=5):
    # Made-up AR(1) log-return price path for two materials.
    rnd = random.Random(seed)
    rows = []
    for m, phi in (("GOLD", 0.3), ("SILVER", -0.2)):
        price, r = 100.0, 0.0
        d = dt.date(2000, 1, 3)
        for _ in range(n):
            r = phi * r + rnd.gauss(0, 0.01)
            price *= math.exp(r)
            rows.append((m, d, price))
            d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "material string, date date, price double")


def test_normal_equations_match_least_squares(spark):
    s = _series(spark)
    p = 3
    rows = MD.lagged_returns(s, p)
    sums = {r.material: r for r in MD.normal_equations(rows, p).collect()}
    for m in ("GOLD", "SILVER"):
        pdf = rows.where((F.col("material") == m) & F.col(f"l{p}").isNotNull()).toPandas()
        x = np.column_stack([np.ones(len(pdf))] + [pdf[f"l{i}"] for i in range(1, p + 1)])
        want = np.linalg.lstsq(x, pdf["r"].to_numpy(), rcond=None)[0]
        assert np.allclose(MD.solve(sums[m], p), want, atol=1e-6)


def test_forecast_beats_nothing_on_autocorrelated_returns(spark):
    out = {r.material: r for r in MD.next_day_forecast(spark, _series(spark), p=2, holdout=0.2).collect()}
    g = out["GOLD"]
    assert g.holdout_points > 100 and g.holdout_rmse < g.naive_rmse
    assert g.forecast_price > 0 and g.last_date == dt.date(2000, 1, 3) + dt.timedelta(days=1499)


def test_regimes_separate_calm_and_turbulent_months(spark):
    # Made-up monthly features: calm months and turbulent months per material.
    rows = []
    for m in ("GOLD", "SILVER"):
        for i in range(24):
            turbulent = i % 2 == 1
            rows.append((m, f"20{i // 12 + 10}-{i % 12 + 1:02d}", 0.0 + (0.001 if turbulent else 0.0), 0.05 if turbulent else 0.005, 20))
    feats = spark.createDataFrame(rows, "material string, month string, mean_return double, volatility double, days long")
    got = MD.price_regimes(feats, k=2).collect()
    for r in got:
        assert r.regime == (1 if r.volatility > 0.01 else 0)
