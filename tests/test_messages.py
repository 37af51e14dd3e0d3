import datetime as dt

from pyspark.sql import functions as F

from metalstream.functions.commands import Vocabulary
from metalstream.operators import messages as M

# Invented message contents with their expected route and option.
CASES = [
    ["ping", "ping", None], ["ping x", "unknown_command", "x"], ["Ping", "malformed", None],
    ["", "malformed", None], ["hello", "malformed", None], ["hello hello", "greeting", "hello"],
    ["gold yearly-max", "gold_yearly_max", "yearly-max"],
    ["silver yearly-max", "silver_yearly_max", "yearly-max"],
    ["gold  yearly-max", "unknown_option", " yearly-max"],
    [" gold yearly-max", "unknown_command", "gold yearly-max"],
    ["gold\tyearly-max", "malformed", None],
    ["topic s3", "archive", "s3"], ["topic s3 ", "publish", "s3 "], ["topic R3", "publish", "R3"],
    ["topic ", "publish", ""], ["topic 금 값\n둘째 줄", "publish", "금 값\n둘째 줄"], [None, "malformed", None],
]

SCHEMA = ("message_id long, channel_id long, author_id long, author string, content string, reply_to_id long, "
          "sent_at timestamp, edited_at timestamp, received_at timestamp")


def _chat(spark, contents, author_id=7):
    t = dt.datetime(2024, 1, 1, 12, 0)
    rows = [(i, 1, author_id, "user", c, None, t + dt.timedelta(minutes=i), None, t + dt.timedelta(minutes=i, seconds=1))
            for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, SCHEMA)


def test_routes(spark):
    chat = _chat(spark, [c for c, _, _ in CASES])
    got = {r.message_id: (r.route, r.option) for r in M.message_routes(chat).collect()}
    for i, (_, route, option) in enumerate(CASES):
        assert got[i] == (route, option), CASES[i]


def test_vocabulary_is_a_parameter(spark):
    chat = _chat(spark, ["안녕 안녕", "금 연간최고", "주제 s3"])
    vocab = Vocabulary(hello="안녕", gold="금", silver="은", topic="주제", yearly_max="연간최고")
    assert [r.route for r in M.message_routes(chat, vocab).orderBy("message_id").collect()] == ["greeting", "gold_yearly_max", "archive"]


def test_bot_messages_and_copies_dropped(spark):
    chat = _chat(spark, ["ping"], author_id=M.BOT_AUTHOR_ID).unionByName(_chat(spark, ["topic a"]))
    chat = chat.unionByName(chat)
    out = M.message_routes(chat).collect()
    assert len(out) == 1 and out[0].route == "publish"


def test_sessions_match_brute_force(spark, sf001):
    msgs = M.user_messages(spark.read.parquet(f"{sf001}/chat_messages.parquet"))
    got = sorted((r.author_id, r.session_start, r.session_end, r.messages)
                 for r in M.author_sessions(msgs, 30).collect())
    rows = sorted((r.author_id, r.sent_at, r.message_id) for r in msgs.collect())
    want, cur = [], None
    for a, t, _ in rows:
        if cur and cur[0] == a and (t - cur[2]).total_seconds() <= 1800:
            cur = [a, cur[1], t, cur[3] + 1]
        else:
            if cur:
                want.append(tuple(cur))
            cur = [a, t, t, 1]
    want.append(tuple(cur))
    assert got == sorted(want)


def test_delay_percentiles_are_nearest_rank(spark):
    t = dt.datetime(2024, 1, 1, 0, 0)
    delays = [1, 2, 3, 4, 100]
    rows = [(i, 1, 7, "u", "x", None, t, None, t + dt.timedelta(seconds=s)) for i, s in enumerate(delays)]
    r = M.delivery_delay_daily(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r.messages, r.p50_s, r.p95_s, r.max_s, r.late) == (5, 3.0, 100.0, 100.0, 1)


def test_publish_payload_bytes(spark):
    routes = M.message_routes(_chat(spark, ["topic é\nb"]))
    r = M.publish_payloads(routes).first()
    assert r.payload == "é\nb" and bytes(r.key) == "é\nb".encode() == bytes(r.value)


def test_approx_authors_within_five_percent(spark, sf001):
    msgs = M.user_messages(spark.read.parquet(f"{sf001}/chat_messages.parquet"))
    exact = {r.day: r.n for r in msgs.groupBy(F.to_date("sent_at").alias("day")).agg(F.count_distinct("author_id").alias("n")).collect()}
    for r in M.approx_distinct_authors_daily(msgs).collect():
        assert abs(r.authors - exact[r.day]) <= 0.05 * exact[r.day]
