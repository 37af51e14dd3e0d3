"""Property tests: Spark expressions against plain-Python statements of the same rules,
on many generated inputs per Spark job."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metalstream.functions.commands import Vocabulary, command_of, option_of, route_of
from metalstream.functions.feed import strict_date
from metalstream.functions.numbers import parse_plain_decimal

WORDS = ["ping", "Ping", "hello", "gold", "silver", "topic", "yearly-max", "s3", "금", "é", "é", "x", ""]
SEPS = [" ", "  ", "\t", "\n", ""]


def route_py(content, v=Vocabulary()):
    c = content if content is not None else ""
    if c == v.ping:
        return "ping", None, None
    if " " not in c:
        return "malformed", None, None
    cmd, opt = c.split(" ", 1)
    if cmd == v.hello and opt == v.hello:
        r = "greeting"
    elif cmd == v.gold and opt == v.yearly_max:
        r = "gold_yearly_max"
    elif cmd == v.silver and opt == v.yearly_max:
        r = "silver_yearly_max"
    elif cmd in (v.hello, v.gold, v.silver):
        r = "unknown_option"
    elif cmd == v.topic and opt == v.archive:
        r = "archive"
    elif cmd == v.topic:
        r = "publish"
    else:
        r = "unknown_command"
    return r, cmd, opt


content = st.one_of(
    st.none(),
    st.lists(st.sampled_from(WORDS + SEPS), max_size=5).map("".join),
    st.text(alphabet=st.sampled_from(list("ab \t\n금é")), max_size=8),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(content, min_size=1, max_size=300))
def test_routes_match_python(spark, contents):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "i int, content string")
    c = F.col("content")
    got = {r.i: (r.route, r.command, r.option) for r in df.select("i", route_of(c).alias("route"), command_of(c).alias("command"), option_of(c).alias("option")).collect()}
    for i, text in enumerate(contents):
        assert got[i] == route_py(text), repr(text)


PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number_py(text):
    if text is None or not PLAIN.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


number_text = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**20, 10**20).map(str),
    st.text(alphabet=st.sampled_from(list("0123456789.,+-eE naNIfity")), max_size=10),
    st.sampled_from(["1e999", "-1e999", "1,234.5", " 5", "5 ", ".5", "5.", "+.5e-3", "0x10", "NaN", "Infinity"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=300))
def test_plain_decimal_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_plain_decimal(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        want = number_py(t)
        assert (got[i] is None and want is None) or (got[i] is not None and want is not None and math.isclose(got[i], want, rel_tol=1e-15)), repr(t)


date_text = st.one_of(
    st.dates().map(lambda d: d.isoformat()),
    st.tuples(st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)).map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.text(alphabet=st.sampled_from(list("0123456789- T:")), max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=300))
def test_strict_date_matches_python(spark, texts):
    import datetime as dt

    def py(t):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return None
        try:
            return dt.date.fromisoformat(t)
        except ValueError:
            return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", strict_date(F.col("t")).alias("d")).collect()}
    for i, t in enumerate(texts):
        want = py(t)
        if want is not None and want.year == 0:
            want = None
        assert got[i] == want, repr(t)


def feed_py(body):
    """Outcomes of one body per the validation rules, using Python's json module."""
    import datetime as dt
    import json

    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    data = doc.get("dataset", {}).get("data") if isinstance(doc, dict) and isinstance(doc.get("dataset"), dict) else None
    if not isinstance(data, list):
        return [(None, "bad_envelope")]

    def number(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            return float(v) if math.isfinite(float(v)) else None
        return number_py(v) if isinstance(v, str) else None

    def date(v):
        if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return None
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None

    out = []
    for i, row in enumerate(data):
        if not isinstance(row, list) or len(row) < 3:
            out.append((i, "short_row"))
        elif date(row[0]) is None:
            out.append((i, "bad_date"))
        elif number(row[1]) is None or number(row[2]) is None:
            out.append((i, "bad_price"))
        else:
            out.append((i, "accepted"))
    return out


value_json = st.one_of(
    st.sampled_from(['"2023-01-03"', '"2023-02-30"', '"2023"', "2023", '"20230103"', '" 2023-01-03"']),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["null", '"NaN"', '"1,234.5"', '"12.50"', '"-3e2"', '"x"', "true", "[1]", '{"a":1}', "1e999"]),
)
row_json = st.one_of(
    st.lists(value_json, max_size=5).map(lambda vs: "[" + ",".join(vs) + "]"),
    st.lists(value_json, min_size=3, max_size=5).map(lambda vs: '["2024-02-29",' + ",".join(vs[1:]) + "]"),
    st.sampled_from(['"row"', "7", "null"]),
)
body_json = st.one_of(
    st.lists(row_json, max_size=4).map(lambda rows: '{"dataset":{"dataset_code":"X","data":[' + ",".join(rows) + "]}}"),
    st.lists(row_json, max_size=3).map(lambda rows: '{"dataset":{"data":[' + ",".join(rows) + "]"),
    st.sampled_from(['{"error":"limit"}', "<html></html>", '{"dataset":{"data":null}}', '{"dataset":{"data":"x"}}', "[1,2]", ""]),
    st.none(),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(body_json, min_size=1, max_size=200))
def test_feed_outcomes_match_python(spark, bodies):
    import datetime as dt

    from metalstream.operators.feed import feed_outcomes

    rows = [(i, "GOLD", dt.date(2024, 1, 2), dt.datetime(2024, 1, 3), 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, material string, request_date date, fetched_at timestamp, http_status int, body string")
    got = {}
    for r in feed_outcomes(df).collect():
        got.setdefault(r.response_id, []).append((r.row_index, r.outcome))
    for i, b in enumerate(bodies):
        assert sorted(got.get(i, []), key=str) == sorted(feed_py(b), key=str), repr(b)
