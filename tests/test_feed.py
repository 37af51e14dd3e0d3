import datetime as dt

import pytest
from pyspark.sql import functions as F

from metalstream.functions import feed as FF
from metalstream.operators import feed as OF
from metalstream.plans import feed as PF
from metalstream.sources.warehouse import ParquetWarehouse

# Invented feed bodies, one per edge case: expected accepted rows and reject reasons.
BODIES = [
    ('{"dataset":{"data":[["2023-01-03",10.5,11.25,9.0,null]]}}', 1, []),
    ('{"dataset":{"data":[["2023-01-03",10,11],["2023-01-04",12,13]]}}', 2, []),
    ('{"dataset":{"data":[]}}', 0, []),
    ('{"dataset":{"data":[["2023-01-03",10.5,null],["2023-01-04",12,13]]}}', 1, ["bad_price"]),
    ('{"dataset":{"data":[["2023-01-03",null,11.25]]}}', 0, ["bad_price"]),
    ('{"dataset":{"data":[["2023-01-03",10.5,"NaN"]]}}', 0, ["bad_price"]),
    ('{"dataset":{"data":[["2023-01-03","1,234.5","7"]]}}', 0, ["bad_price"]),
    ('{"dataset":{"data":[["2023-01-03","1234.5","7e1"]]}}', 1, []),
    ('{"dataset":{"data":[["2023-02-30",10.5,11.25]]}}', 0, ["bad_date"]),
    ('{"dataset":{"data":[["2023",10.5,11.25]]}}', 0, ["bad_date"]),
    ('{"dataset":{"data":[["2023-01-03",10.5]]}}', 0, ["short_row"]),
    ('{"error":"limit"}', 0, ["bad_envelope"]),
    ("{not json", 0, ["bad_envelope"]),
    ('{"dataset":{"data":[["2023-01-03",1,2]', 0, ["bad_envelope"]),
    ("<html><body>down</body></html>", 0, ["bad_envelope"]),
    (None, 0, ["bad_envelope"]),
]


@pytest.fixture()
def responses(spark):
    rows = [
        (i, "GOLD" if i % 2 else "SILVER", dt.date(2023, 1, 3), dt.datetime(2023, 1, 4, 3, 0), 200, b)
        for i, (b, _, _) in enumerate(BODIES)
    ]
    return spark.createDataFrame(rows, "response_id long, material string, request_date date, fetched_at timestamp, http_status int, body string")


def test_outcomes_per_body(responses):
    out = OF.feed_outcomes(responses).collect()
    for i, (_, accepted, reasons) in enumerate(BODIES):
        mine = [r for r in out if r.response_id == i]
        assert sum(r.outcome == "accepted" for r in mine) == accepted, BODIES[i]
        assert sorted(r.outcome for r in mine if r.outcome != "accepted") == sorted(reasons), BODIES[i]


def test_accepted_plus_rejected_equals_rows_and_envelopes(responses):
    out = OF.feed_outcomes(responses)
    acc = OF.accepted_rows(out).count()
    rej = OF.rejected_rows(out).count()
    data_rows = 1 + 2 + 0 + 2 + 1 + 1 + 1 + 1 + 1 + 1 + 1
    envelopes = 5
    assert acc + rej == data_rows + envelopes


def test_values_are_typed(responses):
    r = OF.accepted_rows(OF.feed_outcomes(responses)).where(F.col("response_id") == 7).first()
    assert r.price_date == dt.date(2023, 1, 3) and r.value1 == 1234.5 and r.value2 == 70.0


def test_calendar(spark, sf001):
    metals = spark.read.parquet(f"{sf001}/metals.parquet")
    cal = PF.request_calendar(metals, dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    assert cal.count() == 520
    assert cal.orderBy("request_date").first().date_key == "20220103"
    assert PF.request_calendar(metals, dt.date(2022, 1, 1), dt.date(2022, 1, 2)).count() == 0
    with pytest.raises(ValueError):
        PF.request_calendar(metals, dt.date(2022, 2, 1), dt.date(2022, 1, 1))
    with pytest.raises(ValueError):
        PF.request_calendar(metals, dt.date(2022, 1, 1), dt.date(2022, 1, 5), ["COPPER"])


def test_ingest_appends_and_quarantines(spark, responses, scratch):
    wh = ParquetWarehouse(spark, f"{scratch}/wh")
    acc = PF.run_ingest(spark, responses, wh, f"{scratch}/s1")
    n = acc.count()
    gold = wh.read("gold_prices")
    assert set(gold.columns) == {"date", "usd_am", "usd_pm"}
    assert gold.count() + wh.read("silver_prices").count() == n
    assert wh.read("feed_quarantine").count() == sum(len(r) for _, _, r in BODIES)
    PF.run_ingest(spark, responses, wh, f"{scratch}/s2")
    assert wh.read("gold_prices").count() + wh.read("silver_prices").count() == 2 * n


def test_daily_run_weekend_is_empty(spark, sf001, scratch):
    responses = spark.read.parquet(f"{sf001}/feed_responses.parquet")
    wh = ParquetWarehouse(spark, f"{scratch}/wh")
    assert PF.run_daily_feed(spark, responses, dt.date(2023, 1, 7), wh, f"{scratch}/s").count() == 0


def test_fetch_runs_on_executors_and_keeps_the_key_out(spark):
    from metalstream.sources.feed_http import fetch_feed

    requests = spark.createDataFrame(
        [("GOLD", dt.date(2023, 1, d), f"202301{d:02d}") for d in range(2, 28)], "material string, request_date date, date_key string"
    )

    def fake(url, timeout):
        # A made-up service: answers with the requested day, times out for the 13th.
        if url.endswith("20230113"):
            raise TimeoutError("slow " + url)
        return 200, '{"dataset":{"data":[["%s",1,2]]}}' % url.rsplit("=", 1)[-1]

    out = fetch_feed(requests, url_template="svc?key={api_key}&d={date_key}", api_key="SECRET", fetcher=fake,
                     parallelism=3, concurrency=2).collect()
    assert len(out) == 26
    bad = [r for r in out if r.date_key == "20230113"]
    assert bad[0].http_status == 0 and bad[0].error == "TimeoutError"
    assert all(r.http_status == 200 and r.body.startswith('{"dataset"') for r in out if r.date_key != "20230113")
    assert not any("SECRET" in str(v) for r in out for v in r)


def test_only_strict_json_and_whole_numbers_pass(spark):
    from metalstream.functions.feed import envelope_values, row_outcome

    good = '{"dataset": {"data": [["2024-01-02", 1.5, "2"]]}}'
    bodies = [good, good.replace('"', "'"), good + " trailing", good.replace("1.5", "NaN"), good + "," + good]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r.i for r in df.where(envelope_values(df.body).isNotNull()).collect()] == [0]
    row = spark.createDataFrame([(["2024-01-02", "12.5\n", "1"],), (["2024-01-02\n", "12.5", "1"],)], "v array<string>")
    assert [r[0] for r in row.select(row_outcome(row.v)).collect()] == ["bad_price", "bad_date"]


def test_only_whole_bodies_are_accepted(spark):
    good = '{"dataset":{"data":[["2024-01-02",1,2]]}}'  # made up, as are the faults below
    bodies = [good, f" {good} ", f"{good}] junk", f"{good}],[1", f'{good},{{"end":"1"}}] junk', f"{good},{good}", f"{good} x", f"[{good}]", "", "]", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    assert [r.i for r in rows.where(FF.envelope_values(F.col("body")).isNotNull()).collect()] == [0, 1]
    assert [r.i for r in rows.where(FF.envelope_rows(F.col("body")).isNotNull()).collect()] == [0, 1]
