"""Physical-plan checks: jobs stay in the JVM, aggregate partially before shuffling, and
read only the columns they use."""

import pytest

from metalstream.plans import feed, messages, prices, reports, topics

PURE = {
    **{n: getattr(prices, n) for n in [
        "daily_returns", "moving_average_price", "rolling_volatility", "running_all_time_high", "max_drawdown_yearly",
        "price_jump_outliers", "approx_yearly_median_price", "gold_silver_ratio", "monthly_max_price",
        "price_date_conflicts", "yearly_max_date", "yearly_price_range", "am_pm_spread_yearly",
        "price_missing_weekdays", "price_trend_fit"]},
    "gold_yearly_max": reports.gold_yearly_max,
    "yearly_max_by_material": reports.yearly_max_by_material,
    **{n: getattr(feed, n) for n in [
        "feed_rejects", "feed_latest_responses", "feed_reject_summary", "feed_fetch_status_daily",
        "feed_request_mismatch", "ingest_to_report", "feed_fetch_retry_plan"]},
    **{n: getattr(messages, n) for n in [
        "message_dedup", "route_counts_daily", "top_authors", "unknown_commands_top", "report_requests_monthly",
        "delivery_delay_daily", "approx_distinct_authors_daily", "publish_vs_topic_reconcile"]},
    **{n: getattr(topics, n) for n in [
        "consumer_positions", "partition_skew", "topic_throughput_windows", "late_records", "duplicate_payloads",
        "offset_gaps", "latest_record_per_key", "invalid_value_counts", "approx_distinct_payloads"]},
}

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PURE))
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(PURE[name](spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_aggregates_are_partial_then_final(spark, sf001):
    for name in ["gold_yearly_max", "consumer_positions", "latest_record_per_key", "feed_latest_responses"]:
        plan = _plan(PURE[name](spark, sf001))
        assert "partial_" in plan, (name, plan)


def test_scans_read_only_used_columns(spark, sf001):
    plan = _plan(topics.consumer_positions(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan, plan
    plan = _plan(reports.gold_yearly_max(spark, sf001))
    assert "ReadSchema: struct<date:date,usd_pm:double>" in plan, plan
