"""Fetching the daily price feed on executors.

Requests are spread over ``parallelism`` tasks, and each task keeps a bounded number of
requests in flight (``concurrency``), each with a timeout; the product of the two is the
concurrency limit against the service. The fetch function is
a parameter: the default speaks HTTP(S) through ``urllib`` (which also opens ``file:``
URLs), and tests or replays pass their own. The API key is added inside the task and is
never written to a column or an error message.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Template of the feed's per-material daily dataset URL; ``{material}`` and ``{date_key}``
# (yyyyMMdd) are filled per request, ``{api_key}`` inside the fetching task.
DEFAULT_URL_TEMPLATE = (
    "https://data.nasdaq.com/api/v3/datasets/LBMA/{material}.json"
    "?api_key={api_key}&start_date={date_key}&end_date={date_key}"
)

FETCH_SCHEMA = (
    "material string, request_date date, date_key string, fetched_at timestamp, "
    "http_status int, body string, error string"
)

Fetcher = Callable[[str, float], tuple[int, str | None]]


def http_fetch(url: str, timeout: float) -> tuple[int, str | None]:
    """GET ``url``; returns (status, body). Raises if there is no response, or if its body is
    not UTF-8 and so can't be kept as it is."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return int(getattr(resp, "status", 200) or 200), resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8") if e.fp is not None else None
        return int(e.code), body


def fetch_one(fetcher: Fetcher, url: str, timeout: float) -> tuple[int, str | None, str | None]:
    """Status, body and the name of the error, if any; its message might hold the API key."""
    try:
        return *fetcher(url, timeout), None
    except Exception as e:
        cause = getattr(e, "reason", None)
        return 0, None, type(cause if isinstance(cause, Exception) else e).__name__


def fetch_feed(
    requests: DataFrame,
    url_template: str = DEFAULT_URL_TEMPLATE,
    api_key: str = "",
    fetcher: Fetcher = http_fetch,
    parallelism: int = 4,
    concurrency: int = 4,
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch every ``material, request_date, date_key`` row; one response row each.

    Requests are spread over ``parallelism`` tasks and each task keeps at most
    ``concurrency`` requests in flight, so the service sees at most
    ``parallelism * concurrency`` concurrent requests. Fetching is a side effect: save the
    result (``df.write``) before using it twice, or every action fetches again.
    """

    def one(material, request_date, date_key):
        url = url_template.format(material=material, date_key=date_key, api_key=api_key)
        status, body, error = fetch_one(fetcher, url, timeout)
        return (material, request_date, date_key, dt.datetime.now(dt.timezone.utc), status, body, error)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                out = list(pool.map(one, pdf["material"], pdf["request_date"], pdf["date_key"]))
                yield pd.DataFrame(out, columns=["material", "request_date", "date_key", "fetched_at", "http_status", "body", "error"])

    return requests.select("material", "request_date", "date_key").repartition(parallelism).mapInPandas(run, FETCH_SCHEMA).withColumn(
        "response_id", F.xxhash64("material", "request_date", "fetched_at")
    )
