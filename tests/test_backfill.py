"""Backfills that are repeated, split or stopped leave the same tables and ledger as one run."""

import datetime as dt
import os

import pytest

from metalstream.plans import backfill, feed, reports
from metalstream.sources.tables import read_table

TABLES = ("gold_prices", "silver_prices", "feed_quarantine", "feed_ledger")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def state(spark, into):
    return {t: sorted(map(str, read_table(spark, into, t).collect())) for t in TABLES}


@pytest.fixture(scope="module")
def once(spark, root, tmp_path_factory):
    into = str(tmp_path_factory.mktemp("once"))
    ledger = sorted(map(str, backfill.feed_backfill(spark, root, into=into).collect()))
    return ledger, state(spark, into)


def test_a_repeated_or_split_run_changes_nothing(spark, root, scratch, once):
    middle = dt.date(2015, 6, 10)
    backfill.feed_backfill(spark, root, end=middle, into=scratch)
    backfill.feed_backfill(spark, root, start=dt.date(2014, 1, 1), end=middle, materials=["GOLD"], into=scratch)
    for _ in range(2):
        assert sorted(map(str, backfill.feed_backfill(spark, root, into=scratch).collect())) == once[0]
        assert state(spark, scratch) == once[1]
    assert reports.gold_yearly_max(spark, scratch).count() > 0


@pytest.mark.parametrize("moved", range(-1, 5))
def test_a_run_that_stops_anywhere_is_finished_by_the_next(spark, root, scratch, once, monkeypatch, moved):
    """It stops after ``moved`` tables, or (-1) before all is staged."""
    tables = iter(range(moved))
    move = backfill.move_files

    def stopping(*args):
        if next(tables, None) is None:
            raise OSError("stopped")
        move(*args)

    with monkeypatch.context() as m:
        if moved < 0:
            m.setattr(backfill.OF, "rejected_rows", stopping)
        else:
            m.setattr(backfill, "move_files", stopping)
        if moved < len(TABLES):
            with pytest.raises(OSError):
                backfill.feed_backfill(spark, root, into=scratch)
    assert sorted(map(str, backfill.feed_backfill(spark, root, into=scratch).collect())) == once[0]
    assert state(spark, scratch) == once[1]


def test_a_day_loads_what_the_daily_run_loads(spark, root, scratch):
    day = max(r.run_date for r in backfill.feed_backfill(spark, root, into=f"{scratch}/a").where("accepted > 0").collect())
    backfill.feed_backfill(spark, root, start=day, end=day, into=f"{scratch}/b")
    feed.daily_feed_run(spark, root, run_date=day, into=f"{scratch}/c")
    for table in TABLES[:3]:
        assert sorted(map(str, read_table(spark, f"{scratch}/b", table).collect())) == sorted(map(str, read_table(spark, f"{scratch}/c", table).collect()))


def test_a_later_response_fills_a_day_without_one(spark, root, scratch):
    responses = read_table(spark, root, "feed_responses")
    day = responses.where("material = 'GOLD' and weekday(request_date) < 5").first().request_date
    for part in ("a", "b"):
        read_table(spark, root, "metals").write.parquet(f"{scratch}/{part}/metals.parquet")
    responses.where(f"not (material = 'GOLD' and request_date = date'{day}')").write.parquet(f"{scratch}/a/feed_responses.parquet")
    responses.write.parquet(f"{scratch}/b/feed_responses.parquet")
    found = [backfill.feed_backfill(spark, f"{scratch}/{part}", day, day, ["GOLD"], f"{scratch}/into").first() for part in ("a", "b")]
    assert found[0].response_id is None and found[0].accepted == 0 and found[1].response_id is not None
    with pytest.raises(ValueError):
        backfill.feed_backfill(spark, root, dt.date(2020, 1, 2), dt.date(2020, 1, 1), into=scratch)
