import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from metalstream.plans.feed import feed_table, feed_table_query


@pytest.fixture()
def service(scratch):
    """A made-up price service that notes each request in a file of its own."""

    def answer(url, timeout):
        material, day = re.search(r"/(\w+)\.json.*start_date=(\d{8})", url).groups()
        n = len(os.listdir(scratch))
        open(f"{scratch}/{material}-{day}-{os.getpid()}-{n}", "w").close()
        if day == "20240103":
            return 500, "busy"
        return 200, f'{{"dataset": {{"data": [["{day[:4]}-{day[4:6]}-{day[6:]}", 10, 20.5], ["bad", 1, 2]]}}}}'

    return answer, lambda: sorted(tuple(name.split("-")[:2]) for name in os.listdir(scratch))


def test_filters_reduce_the_requests(spark, service):
    answer, sent = service
    table = feed_table(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 14), answer)
    assert sent() == []
    some = table.where((F.col("material") == "GOLD") & (F.col("request_date") >= dt.date(2024, 1, 4)) & (F.col("request_date") < dt.date(2024, 1, 9)))
    rows = some.collect()
    assert sent() == [("GOLD", d) for d in ("20240104", "20240105", "20240108")]  # no weekend, none twice
    assert [(r.row_index, r.value1, r.value2) for r in rows] == [(0, 10.0, 20.5)] * 3
    everything = table.collect()
    assert len(sent()) == 3 + 20 and len(everything) == 18
    assert set(rows) == {r for r in everything if r.material == "GOLD" and dt.date(2024, 1, 4) <= r.request_date < dt.date(2024, 1, 9)}
    assert table.where("value1 > 10 or material = 'TIN'").collect() == []


def test_ranges(spark, data_dir, service):
    root = os.path.join(data_dir, "sf0.001")
    days = feed_table_query(spark, root, dt.date(2024, 1, 1), dt.date(2024, 1, 2), ["SILVER"], service[0]).collect()
    assert {(r.material, r.request_date) for r in days} == {("SILVER", dt.date(2024, 1, d)) for d in (1, 2)}
    with pytest.raises(Exception, match="after end"):
        feed_table_query(spark, root, dt.date(2024, 1, 2), dt.date(2024, 1, 1), fetcher=service[0]).collect()
