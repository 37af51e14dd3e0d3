import datetime as dt

from metalstream.operators import reports
from metalstream.operators.prices import PRICE_TABLES, material_prices


def _gold(spark, rows):
    return spark.createDataFrame(rows, "date date, usd_am double, usd_pm double")


def test_yearly_max_edge_cases(spark):
    d = dt.date
    # Invented prices: year boundary, duplicate, higher unused column, text-vs-number order,
    # an all-null year and a null date.
    rows = [
        (d(2021, 12, 31), 5000.0, 999.5), (d(2021, 6, 1), 1790.0, 1800.0),
        (d(2022, 1, 1), 1810.0, 1805.25), (d(2022, 1, 1), 1810.0, 1805.25),
        (d(2022, 12, 30), 1812.0, None), (d(2023, 1, 3), 1835.0, None), (None, 1.0, 2.0),
        (d(2023, 5, 5), 1.0, float("nan")),
    ]
    got = [tuple(r) for r in reports.yearly_max(_gold(spark, rows), "usd_pm").collect()]
    assert got == [("2023", None), ("2022", 1805.25), ("2021", 1800.0), (None, 2.0)]


def test_yearly_max_empty(spark):
    assert reports.yearly_max(_gold(spark, []), "usd_pm").count() == 0


def test_duplicates_and_partitioning_do_not_change_maxima(spark, sf001):
    gold = spark.read.parquet(f"{sf001}/gold_prices.parquet")
    base = sorted(reports.yearly_max(gold, "usd_pm").collect(), key=str)
    doubled = gold.unionByName(gold).repartition(7)
    assert sorted(reports.yearly_max(doubled, "usd_pm").collect(), key=str) == base


def test_by_material_equals_each_report(spark, sf001):
    tables = {s.table: spark.read.parquet(f"{sf001}/{s.table}.parquet") for s in PRICE_TABLES}
    both = reports.yearly_max_by_material(material_prices(tables))
    for s in PRICE_TABLES:
        own = [tuple(r) for r in reports.yearly_max(tables[s.table], s.report_column).collect()]
        mine = [(r.year, r.max_price) for r in both.collect() if r.material == s.material]
        assert mine == own


def test_report_scan_prunes_columns(spark, sf001):
    gold = spark.read.parquet(f"{sf001}/gold_prices.parquet")
    plan = reports.yearly_max(gold, "usd_pm")._jdf.queryExecution().executedPlan().toString()
    assert "usd_am" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
