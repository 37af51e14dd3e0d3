"""Repaired price tables, a raw store without needless responses, and tables that match their feed."""

import datetime as dt
import os

import pytest

from metalstream.operators import feed as OF
from metalstream.operators import prices as P
from metalstream.plans import feed, upkeep
from metalstream.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_each_fed_row_is_accounted_for(spark, root):
    accepted = OF.accepted_rows(OF.feed_outcomes(read_table(spark, root, "feed_responses")))
    rows = upkeep.price_table_reconcile(spark, root).collect()
    assert sum(r.fed for r in rows) == accepted.count()
    assert sum(r.stored for r in rows) == sum(read_table(spark, root, s.table).count() for s in P.PRICE_TABLES)


def test_equal_tables_leave_nothing_open(spark):
    kind = "material string, date date, value1 double, value2 double"
    fed = [("GOLD", None, 0.0, None), ("GOLD", None, -0.0, None), ("SILVER", dt.date(2024, 1, 1), float("nan"), 1.0)]
    stored = [("GOLD", None, 0.0, None)] * 2 + fed[2:]
    rows = P.reconcile_prices(spark.createDataFrame(fed, kind), spark.createDataFrame(stored, kind)).collect()
    assert sorted((r.fed, r.stored, r.missing, r.unexplained) for r in rows) == [(1, 1, 0, 0), (2, 2, 0, 0)]
