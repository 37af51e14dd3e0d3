"""Models over daily price series: an autoregressive next-day forecast and k-means price
regimes.

The forecast fits, per material, a linear model of the next daily log return on the
previous ``p`` log returns. The fit is one grouped aggregate of the normal-equation sums
(X'X and X'y) for every material at once; only those (p+1)^2 + (p+1) numbers per material
reach the driver, where a tiny linear system is solved. Accuracy is measured on the last
``holdout`` share of each material's dates with a model fitted on the dates before them,
against the no-change forecast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def lagged_returns(series: DataFrame, p: int) -> DataFrame:
    """``material, date, price, r, l1..lp``: log return of each priced date and the ``p``
    returns before it (positive prices only)."""
    w = Window.partitionBy("material").orderBy("date")
    pos = series.where(F.col("price") > 0)
    r = pos.withColumn("r", F.ln(F.col("price") / F.lag("price").over(w)))
    for i in range(1, p + 1):
        r = r.withColumn(f"l{i}", F.lag("r", i).over(w))
    return r


def _design(p: int):
    return [F.lit(1.0)] + [F.col(f"l{i}") for i in range(1, p + 1)]


def normal_equations(rows: DataFrame, p: int) -> DataFrame:
    """Per material: ``n`` and the sums of X'X and X'y over complete rows."""
    xs = _design(p)
    aggs = [F.count("*").alias("n")]
    for i, a in enumerate(xs):
        aggs.append(F.sum(a * F.col("r")).alias(f"xy_{i}"))
        for j, b in enumerate(xs):
            if j >= i:
                aggs.append(F.sum(a * b).alias(f"xx_{i}_{j}"))
    complete = rows.where(F.col("r").isNotNull() & F.col(f"l{p}").isNotNull())
    return complete.groupBy("material").agg(*aggs)


def solve(sums_row, p: int, ridge: float = 1e-10) -> np.ndarray:
    k = p + 1
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = sums_row[f"xy_{i}"]
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = sums_row[f"xx_{i}_{j}"]
    xtx += np.eye(k) * ridge * max(1.0, float(np.trace(xtx)))
    return np.linalg.solve(xtx, xty)


def _coefficients(spark: SparkSession, rows: DataFrame, p: int) -> DataFrame:
    fitted = []
    for row in normal_equations(rows, p).collect():
        if row["n"] > p + 1:
            beta = solve(row, p)
            fitted.append((row["material"], int(row["n"]), [float(b) for b in beta]))
    return spark.createDataFrame(fitted, "material string, train_points long, beta array<double>")


def _predict(beta_col: str, p: int):
    pred = F.get(F.col(beta_col), 0)
    for i in range(1, p + 1):
        pred = pred + F.get(F.col(beta_col), i) * F.col(f"l{i}")
    return pred


def next_day_forecast(spark: SparkSession, series: DataFrame, p: int = 5, holdout: float = 0.1) -> DataFrame:
    """Per material: the forecast for the next priced day and held-out accuracy."""
    rows = lagged_returns(series, p)
    rank = F.percent_rank().over(Window.partitionBy("material").orderBy("date"))
    rows = rows.withColumn("_pr", rank)
    train = rows.where(F.col("_pr") < 1 - holdout)
    test = rows.where((F.col("_pr") >= 1 - holdout) & F.col("r").isNotNull() & F.col(f"l{p}").isNotNull())
    coef_train = _coefficients(spark, train, p).withColumnRenamed("beta", "beta_train").drop("train_points")
    scored = test.join(F.broadcast(coef_train), "material").withColumn("pred", _predict("beta_train", p))
    accuracy = scored.groupBy("material").agg(
        F.count("*").alias("holdout_points"),
        F.sqrt(F.avg((F.col("pred") - F.col("r")) ** 2)).alias("holdout_rmse"),
        F.sqrt(F.avg(F.col("r") ** 2)).alias("naive_rmse"),
    )
    coef = _coefficients(spark, rows, p)
    # Features for the next day: the latest return becomes lag 1, and so on.
    last = rows.groupBy("material").agg(F.max_by(F.struct("date", "price", "r", *[f"l{i}" for i in range(1, p)]), "date").alias("z"))
    nxt = last.select(
        "material",
        F.col("z.date").alias("last_date"),
        F.col("z.price").alias("last_price"),
        F.col("z.r").alias("l1"),
        *[F.col(f"z.l{i - 1}").alias(f"l{i}") for i in range(2, p + 1)],
    )
    fc = nxt.join(F.broadcast(coef), "material").withColumn("forecast_return", _predict("beta", p))
    out = fc.join(accuracy, "material", "left").select(
        "material",
        "last_date",
        "last_price",
        "forecast_return",
        (F.col("last_price") * F.exp("forecast_return")).alias("forecast_price"),
        "train_points",
        F.coalesce("holdout_points", F.lit(0)).cast("bigint").alias("holdout_points"),
        "holdout_rmse",
        "naive_rmse",
    )
    return out


def monthly_features(series: DataFrame) -> DataFrame:
    """``material, month, mean_return, volatility, days`` from daily log returns."""
    w = Window.partitionBy("material").orderBy("date")
    r = series.where(F.col("price") > 0).withColumn("r", F.ln(F.col("price") / F.lag("price").over(w))).where(F.col("r").isNotNull())
    return (
        r.groupBy("material", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.avg("r").alias("mean_return"), F.stddev_samp("r").alias("volatility"), F.count("*").alias("days"))
        .where(F.col("volatility").isNotNull())
    )


def price_regimes(features: DataFrame, k: int = 3, seed: int = 7, max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Cluster months into ``k`` regimes with Spark ML k-means on per-material standardised
    (mean_return, volatility); regimes are numbered by rising centre volatility."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    stats = features.groupBy("material").agg(
        F.avg("mean_return").alias("m_r"), F.stddev_samp("mean_return").alias("s_r"),
        F.avg("volatility").alias("m_v"), F.stddev_samp("volatility").alias("s_v"),
    )
    z = features.join(F.broadcast(stats), "material").select(
        *features.columns,
        ((F.col("mean_return") - F.col("m_r")) / F.coalesce(F.nullif("s_r", F.lit(0.0)), F.lit(1.0))).alias("z_r"),
        ((F.col("volatility") - F.col("m_v")) / F.coalesce(F.nullif("s_v", F.lit(0.0)), F.lit(1.0))).alias("z_v"),
    )
    vec = VectorAssembler(inputCols=["z_r", "z_v"], outputCol="features").transform(z.fillna(0.0, ["z_r", "z_v"]))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster").fit(vec)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"price regimes did not settle in {max_iter} iterations")
    centres = model.clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (centres[i][1], centres[i][0]))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    out = model.transform(vec).select(
        "material", "month", "mean_return", "volatility", "days", relabel[F.col("cluster")].cast("int").alias("regime")
    )
    return out.withColumn("iterations", F.lit(int(model.summary.numIter)))
