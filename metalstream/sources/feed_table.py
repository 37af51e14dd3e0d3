"""The price service as a table: a query's filters decide which requests are sent.

    spark.dataSource.register(price_feed(api_key="..."))
    feed = spark.read.format("price_feed").option("start", "2024-01-01").option("end", "2024-12-31").load()
    feed.where("material = 'GOLD' and request_date >= date'2024-06-01'")

There is one row, and one request, for each material and Monday-to-Friday day. Filters that compare
``material`` or ``request_date`` with constants are taken over if the session allows it
(``spark.sql.python.filterPushdown.enabled``), and then only matching requests are sent. Spark reuses
the requests of the last filtered query on a loaded table for a query without filters, so load the
table anew for that, or use ``plans.feed.feed_table``, which always filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from operator import eq, ge, gt, le, lt

from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, IsNotNull, LessThan, LessThanOrEqual,
)

from metalstream.sources.feed_http import DEFAULT_URL_TEMPLATE, Fetcher, fetch_one, http_fetch

PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"
COLUMNS = ("material", "request_date")
_COMPARE = {EqualTo: eq, GreaterThan: gt, GreaterThanOrEqual: ge, LessThan: lt, LessThanOrEqual: le}


@dataclass
class Requests(InputPartition):
    wanted: list[tuple[str, dt.date]]


class PriceFeedReader(DataSourceReader):
    def __init__(self, requests: list[tuple[str, dt.date]], send: Callable[[str, dt.date], tuple], parallelism: int, concurrency: int):
        self.requests, self.send, self.parallelism, self.concurrency = requests, send, parallelism, concurrency

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Drop the requests that no row can come from; yields the filters left to Spark."""
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name not in COLUMNS or type(f) not in (*_COMPARE, In, IsNotNull):
                yield f
            elif type(f) is not IsNotNull:  # no row has nulls there
                fits = (lambda v, f=f: v in f.value) if type(f) is In else (lambda v, f=f: _COMPARE[type(f)](v, f.value))
                self.requests = [r for r in self.requests if fits(r[COLUMNS.index(name)])]

    def partitions(self) -> list[Requests]:
        return [Requests(self.requests[i :: self.parallelism]) for i in range(min(self.parallelism, len(self.requests)))] or [Requests([])]

    def read(self, partition: Requests) -> Iterator[tuple]:
        with ThreadPoolExecutor(self.concurrency) as pool:
            for (material, day), answer in zip(partition.wanted, pool.map(lambda r: self.send(*r), partition.wanted)):
                yield (material, day, *answer)


def price_feed(fetcher: Fetcher = http_fetch, url_template: str = DEFAULT_URL_TEMPLATE, api_key: str = "", timeout: float = 30.0) -> type[DataSource]:
    """The data source ``price_feed``, which sends its requests by ``fetcher``.

    Options: ``start`` and ``end`` (yyyy-MM-dd, inclusive), ``materials`` (default ``GOLD,SILVER``),
    ``parallelism`` (tasks, 8) and ``concurrency`` (requests in flight of each task, 4)."""

    def send(material: str, day: dt.date) -> tuple:
        return fetch_one(fetcher, url_template.format(material=material, date_key=f"{day:%Y%m%d}", api_key=api_key), timeout)

    class PriceFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "price_feed"

        def schema(self) -> str:
            return "material string, request_date date, http_status int, body string, error string"

        def reader(self, schema) -> PriceFeedReader:
            start, end = (dt.date.fromisoformat(self.options[c]) for c in ("start", "end"))
            if start > end:
                raise ValueError(f"start {start} is after end {end}")
            days = [start + dt.timedelta(i) for i in range((end - start).days + 1)]
            materials = dict.fromkeys(self.options.get("materials", "GOLD,SILVER").split(","))
            requests = [(m, d) for m in materials for d in days if d.weekday() < 5]
            return PriceFeedReader(requests, send, int(self.options.get("parallelism", 8)), int(self.options.get("concurrency", 4)))

    return PriceFeed
