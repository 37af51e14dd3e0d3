"""Chat-message jobs: routing, publishing, de-duplication and usage analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.functions.commands import Vocabulary
from metalstream.operators import graphs as G
from metalstream.operators import messages as M
from metalstream.session import job_folder, run_folder
from metalstream.sources.tables import read_table, table_path
from metalstream.sources.topic import KafkaTopic, ParquetTopic

BOT = M.BOT_AUTHOR_ID

# Orders for picking one row among copies of a message: the earliest received copy, and
# the latest version (edits after the original, then latest receipt). The remaining
# columns only break ties between copies received at the same instant.
EARLIEST_COPY_ORDER = "(received_at, coalesce(content, ''), coalesce(reply_to_id, -1), author, channel_id, author_id, sent_at)"
LATEST_VERSION_ORDER = (
    "(edited_at IS NOT NULL, coalesce(edited_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'), received_at, "
    "coalesce(content, ''), coalesce(reply_to_id, -1), author, channel_id, author_id, sent_at)"
)

# DuckDB reference SQL. USER_MESSAGES_SQL: original, de-duplicated user messages with routes.
USER_MESSAGES_SQL = f"""
msgs AS (
  SELECT message_id,
         arg_min_null(channel_id, {EARLIEST_COPY_ORDER}) AS channel_id,
         arg_min_null(author_id, {EARLIEST_COPY_ORDER}) AS author_id,
         arg_min_null(author, {EARLIEST_COPY_ORDER}) AS author,
         arg_min_null(content, {EARLIEST_COPY_ORDER}) AS content,
         arg_min_null(sent_at, {EARLIEST_COPY_ORDER}) AS sent_at,
         arg_min_null(reply_to_id, {EARLIEST_COPY_ORDER}) AS reply_to_id
  FROM chat_messages WHERE edited_at IS NULL AND author_id <> {BOT} GROUP BY message_id),
split AS (
  SELECT *, coalesce(content, '') AS c, strpos(coalesce(content, ''), ' ') AS pos FROM msgs),
routed AS (
  SELECT message_id, channel_id, author_id, author, sent_at,
         CASE WHEN pos > 0 THEN substr(c, 1, pos - 1) END AS command,
         CASE WHEN pos > 0 THEN substr(c, pos + 1) END AS option,
         CASE WHEN c = 'ping' THEN 'ping'
              WHEN pos = 0 THEN 'malformed'
              WHEN substr(c, 1, pos - 1) = 'hello' AND substr(c, pos + 1) = 'hello' THEN 'greeting'
              WHEN substr(c, 1, pos - 1) = 'gold' AND substr(c, pos + 1) = 'yearly-max' THEN 'gold_yearly_max'
              WHEN substr(c, 1, pos - 1) = 'silver' AND substr(c, pos + 1) = 'yearly-max' THEN 'silver_yearly_max'
              WHEN substr(c, 1, pos - 1) IN ('hello', 'gold', 'silver') THEN 'unknown_option'
              WHEN substr(c, 1, pos - 1) = 'topic' AND substr(c, pos + 1) = 's3' THEN 'archive'
              WHEN substr(c, 1, pos - 1) = 'topic' THEN 'publish'
              ELSE 'unknown_command' END AS route
  FROM split)"""

MESSAGE_ROUTES_SQL = "WITH" + USER_MESSAGES_SQL + """
SELECT message_id, author_id, sent_at, command, option, route FROM routed
"""

TOPIC_PUBLISH_SQL = "WITH" + USER_MESSAGES_SQL + """
SELECT message_id, option AS payload, encode(option) AS key, encode(option) AS value FROM routed WHERE route = 'publish'
"""

ROUTE_COUNTS_DAILY_SQL = "WITH" + USER_MESSAGES_SQL + """
SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, route, count(*) AS messages, count(DISTINCT author_id) AS authors
FROM routed GROUP BY 1, 2
"""

TOP_AUTHORS_SQL = "WITH" + USER_MESSAGES_SQL + """,
per AS (SELECT author_id, count(*) AS messages, arg_max_null(author, (sent_at, message_id)) AS author FROM msgs GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, author_id) AS INTEGER) AS rank, author_id, messages, author
FROM per ORDER BY messages DESC, author_id LIMIT 10
"""

UNKNOWN_COMMANDS_TOP_SQL = "WITH" + USER_MESSAGES_SQL + """,
per AS (SELECT command, count(*) AS messages FROM routed WHERE route = 'unknown_command' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, encode(command)) AS INTEGER) AS rank, command, messages
FROM per ORDER BY messages DESC, encode(command) LIMIT 20
"""

REPORT_REQUESTS_MONTHLY_SQL = "WITH" + USER_MESSAGES_SQL + """
SELECT strftime(sent_at AT TIME ZONE 'UTC', '%Y-%m') AS month, channel_id, route, count(*) AS requests,
       count(DISTINCT author_id) AS authors
FROM routed WHERE route IN ('gold_yearly_max', 'silver_yearly_max') GROUP BY 1, 2, 3
"""

AUTHOR_SESSIONS_SQL = "WITH" + USER_MESSAGES_SQL + """,
o AS (SELECT author_id, sent_at,
             lag(sent_at) OVER (PARTITION BY author_id ORDER BY sent_at, message_id) AS prev FROM msgs),
b AS (SELECT *, sum(CASE WHEN prev IS NULL OR sent_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY author_id ORDER BY sent_at ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT author_id, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS messages
FROM b GROUP BY author_id, sid
"""

MESSAGE_DEDUP_SQL = f"""
SELECT message_id,
  arg_max_null(channel_id, {LATEST_VERSION_ORDER}) AS channel_id,
  arg_max_null(author_id, {LATEST_VERSION_ORDER}) AS author_id,
  arg_max_null(author, {LATEST_VERSION_ORDER}) AS author,
  arg_max_null(content, {LATEST_VERSION_ORDER}) AS content,
  arg_max_null(reply_to_id, {LATEST_VERSION_ORDER}) AS reply_to_id,
  arg_max_null(sent_at, {LATEST_VERSION_ORDER}) AS sent_at,
  max(edited_at) AS edited_at,
  arg_max_null(received_at, {LATEST_VERSION_ORDER}) AS received_at,
  count(DISTINCT edited_at) + max(CASE WHEN edited_at IS NULL THEN 1 ELSE 0 END) AS versions,
  count(*) AS copies
FROM chat_messages GROUP BY message_id
"""

DELIVERY_DELAY_DAILY_SQL = f"""
WITH m AS (SELECT message_id, arg_min_null(sent_at, {EARLIEST_COPY_ORDER}) AS sent_at, arg_min_null(received_at, {EARLIEST_COPY_ORDER}) AS received_at
           FROM chat_messages WHERE edited_at IS NULL GROUP BY 1),
d AS (SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM m)
SELECT day, count(*) AS messages, quantile_disc(delay, 0.5) AS p50_s, quantile_disc(delay, 0.95) AS p95_s,
       max(delay) AS max_s, count(*) FILTER (WHERE delay > 60) AS late
FROM d GROUP BY 1
"""

REPLY_THREAD_ROOTS_SQL = f"""
WITH RECURSIVE n AS (
  SELECT message_id, arg_min_null(reply_to_id, {EARLIEST_COPY_ORDER}) AS parent FROM chat_messages WHERE edited_at IS NULL GROUP BY 1),
e AS (SELECT n.message_id, CASE WHEN p.message_id IS NULL THEN NULL ELSE n.parent END AS parent
      FROM n LEFT JOIN n p ON p.message_id = n.parent),
walk(message_id, cur, depth) AS (
  SELECT message_id, message_id, 0 FROM e
  UNION ALL
  SELECT w.message_id, e.parent, w.depth + 1 FROM walk w JOIN e ON e.message_id = w.cur
  WHERE e.parent IS NOT NULL AND w.depth < 100000),
ends AS (SELECT w.message_id, w.cur, w.depth FROM walk w JOIN e ON e.message_id = w.cur WHERE e.parent IS NULL)
SELECT e.message_id, ends.cur AS root_id, CAST(ends.depth AS INTEGER) AS depth
FROM e LEFT JOIN ends USING (message_id)
"""

PUBLISH_VS_TOPIC_RECONCILE_SQL = "WITH" + USER_MESSAGES_SQL + """,
pub AS (SELECT encode(option) AS value, count(*) AS published FROM routed WHERE route = 'publish' GROUP BY 1),
top AS (SELECT value, count(*) AS in_topic FROM topic_records WHERE value IS NOT NULL GROUP BY 1)
SELECT coalesce(pub.value, top.value) AS value, coalesce(published, 0) AS published, coalesce(in_topic, 0) AS in_topic,
       greatest(coalesce(published, 0) - coalesce(in_topic, 0), 0) AS missing,
       greatest(coalesce(in_topic, 0) - coalesce(published, 0), 0) AS unexplained
FROM pub FULL OUTER JOIN top ON pub.value = top.value
"""


def _chat(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_messages")


def message_routes(spark: SparkSession, root: str, vocab: Vocabulary = Vocabulary(), bot_author_id: int = BOT) -> DataFrame:
    """Route every user message and write the routed table under the work folder."""
    path = run_folder(spark, "message_routes")
    M.message_routes(_chat(spark, root), vocab, bot_author_id).write.parquet(path)
    return spark.read.parquet(path)


def topic_publish(spark: SparkSession, root: str, topic: str = "chat_payloads", vocab: Vocabulary = Vocabulary(),
                  bot_author_id: int = BOT, into: str | None = None, batch_id: int | None = None,
                  target: KafkaTopic | None = None) -> DataFrame:
    """Append each publish-routed payload to table ``topic_records`` in ``into``, which the archive
    jobs read, or to the Kafka topic ``target``; returns the published payloads. Each run adds its
    records, unless it is given the ``batch_id`` of an earlier one, which it then replaces."""
    staged = run_folder(spark, "topic_payloads")
    M.publish_payloads(M.message_routes(_chat(spark, root), vocab, bot_author_id)).write.parquet(staged)
    saved = spark.read.parquet(staged)
    records = table_path(job_folder(spark, "topic_publish", into), "topic_records")
    (target or ParquetTopic(spark, records, topic)).append(saved, batch_id)
    return saved


def message_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One current row per message id, with version and copy counts."""
    return M.current_messages(_chat(spark, root))


def route_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct users per UTC day and route."""
    return M.route_counts_daily(M.message_routes(_chat(spark, root)))


def top_authors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most active users."""
    return M.top_authors(M.user_messages(_chat(spark, root), columns=["author_id", "author", "sent_at"]), k)


def unknown_commands_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Most frequent unrecognised commands."""
    return M.unknown_commands_top(M.message_routes(_chat(spark, root)), k)


def report_requests_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Yearly-report requests per month, channel and report."""
    msgs = M.user_messages(_chat(spark, root), columns=["channel_id", "author_id", "sent_at", "content"])
    return M.report_requests_monthly(M.routed(msgs))


def author_sessions(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """User sessions split by idle gaps."""
    return M.author_sessions(M.user_messages(_chat(spark, root), columns=["author_id", "sent_at"]), gap_minutes)


def delivery_delay_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery-delay percentiles."""
    return M.delivery_delay_daily(_chat(spark, root))


def approx_distinct_authors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Messages and approximate distinct users per day."""
    return M.approx_distinct_authors_daily(M.user_messages(_chat(spark, root), columns=["author_id", "sent_at"]))


def reply_thread_roots(spark: SparkSession, root: str) -> DataFrame:
    """Root and depth of every message's reply chain."""
    nodes = M.original_messages(_chat(spark, root), ["reply_to_id"]).select("message_id", F.col("reply_to_id").alias("parent_id"))
    return G.thread_roots(nodes)


def author_reply_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of users linked by replies."""
    msgs = M.user_messages(_chat(spark, root), columns=["author_id", "reply_to_id"])
    parents = msgs.select(F.col("message_id").alias("reply_to_id"), F.col("author_id").alias("parent_author"))
    edges = (
        msgs.join(parents, "reply_to_id")
        .where(F.col("author_id") != F.col("parent_author"))
        .select(F.least("author_id", "parent_author").alias("src"), F.greatest("author_id", "parent_author").alias("dst"))
        .distinct()
    )
    comps = G.connected_components(msgs.select(F.col("author_id").alias("id")), edges)
    return comps.select(F.col("id").alias("author_id"), "component_id", "size")


def publish_vs_topic_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Published payloads against topic values, as multisets of bytes."""
    payloads = M.publish_payloads(M.message_routes(_chat(spark, root)))
    return M.reconcile_published(payloads, read_table(spark, root, "topic_records"))
