"""Day, hour and month buckets are UTC whatever the session time zone says."""

import pytest

from metalstream.plans import feed, messages, prices, topics

from helpers import assert_same, duck

CASES = {
    "route_counts_daily": (messages.route_counts_daily, messages.ROUTE_COUNTS_DAILY_SQL),
    "delivery_delay_daily": (messages.delivery_delay_daily, messages.DELIVERY_DELAY_DAILY_SQL),
    "feed_fetch_status_daily": (feed.feed_fetch_status_daily, feed.FEED_FETCH_STATUS_DAILY_SQL),
    "report_requests_monthly": (messages.report_requests_monthly, messages.REPORT_REQUESTS_MONTHLY_SQL),
    "monthly_max_price": (prices.monthly_max_price, prices.MONTHLY_MAX_PRICE_SQL),
}


@pytest.fixture(scope="module")
def new_york(spark):
    s = spark.newSession()
    s.conf.set("spark.sql.session.timeZone", "America/New_York")
    return s


@pytest.mark.parametrize("name", sorted(CASES))
def test_buckets_ignore_session_zone(new_york, sf001, name):
    job, sql = CASES[name]
    assert_same([tuple(r) for r in job(new_york, sf001).collect()], duck(sf001).execute(sql).fetchall())


def test_hour_windows_are_utc_hours(new_york, sf001):
    got = sorted(
        tuple(r)
        for r in topics.topic_throughput_windows(new_york, sf001)
        .selectExpr("topic", "partition", "unix_micros(window_start)", "records", "value_bytes")
        .collect()
    )
    want = sorted((t, p, int(w.timestamp() * 1_000_000), r, b) for t, p, w, r, b in duck(sf001).execute(topics.TOPIC_THROUGHPUT_WINDOWS_SQL).fetchall())
    assert got == want
