"""Chat-message operators: de-duplication, routing and message analytics.

Delivered rows repeat (redeliveries) and reappear edited; ``user_messages`` reduces the
log to the original version of each message, and every analysis of what users asked
starts from it. Reductions per message id are grouped aggregates (``min_by``/``max_by``)
with map-side combine, never windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metalstream.functions.calendar import seconds_between, utc_date, utc_month
from metalstream.functions.commands import Vocabulary, command_of, option_of, route_of
from metalstream.operators.sequences import nearest_rank, sessions

BOT_AUTHOR_ID = 900000000000000001

MESSAGE_COLUMNS = ["message_id", "channel_id", "author_id", "author", "content", "reply_to_id", "sent_at", "edited_at", "received_at"]


def earliest_order():
    """Order for picking the earliest received copy of a message: received_at, then a hash
    of the whole row, so copies received at the same instant resolve deterministically
    while only a number, not the row, travels with the ordering."""
    return F.struct(F.col("received_at"), F.xxhash64(*MESSAGE_COLUMNS).alias("h"))


def original_messages(chat: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message id from the unedited rows: the earliest received copy.

    ``columns`` limits the carried columns to what the caller needs; the choice of copy
    does not depend on it. The reduction is a grouped ``min_by`` with map-side combine."""
    cols = [c for c in (columns or MESSAGE_COLUMNS) if c != "message_id"]
    first = F.min_by(F.struct(*cols), earliest_order())
    return chat.where(F.col("edited_at").isNull()).groupBy("message_id").agg(first.alias("m")).select("message_id", "m.*")


def user_messages(chat: DataFrame, bot_author_id: int = BOT_AUTHOR_ID, columns: list[str] | None = None) -> DataFrame:
    """Original messages written by users (the bot's own are dropped)."""
    users = chat.where(~F.col("author_id").eqNullSafe(F.lit(bot_author_id)))
    return original_messages(users, columns)


def routed(messages: DataFrame, vocab: Vocabulary = Vocabulary()) -> DataFrame:
    """Adds ``command``, ``option`` and ``route`` to messages."""
    content = F.col("content")
    return messages.withColumn("command", command_of(content)).withColumn("option", option_of(content)).withColumn(
        "route", route_of(content, vocab)
    )


ROUTE_COLUMNS = ["message_id", "author_id", "sent_at", "command", "option", "route"]


def message_routes(chat: DataFrame, vocab: Vocabulary = Vocabulary(), bot_author_id: int = BOT_AUTHOR_ID) -> DataFrame:
    msgs = user_messages(chat, bot_author_id, ["author_id", "sent_at", "content"])
    return routed(msgs, vocab).select(*ROUTE_COLUMNS)


def publish_payloads(routes: DataFrame) -> DataFrame:
    """``message_id, payload, key, value`` for publish-routed messages; key and value are
    the UTF-8 bytes of the payload (the option, verbatim)."""
    enc = F.encode(F.col("option"), "UTF-8")
    return routes.where(F.col("route") == "publish").select("message_id", F.col("option").alias("payload"), enc.alias("key"), enc.alias("value"))


def current_messages(chat: DataFrame) -> DataFrame:
    """One current row per message id: latest edit (the unedited row is oldest), ties by
    latest received_at; with ``versions`` (distinct edited_at, null counted once) and
    ``copies`` (rows)."""
    cols = [c for c in MESSAGE_COLUMNS if c != "message_id"]
    # Latest edit, then latest receipt; remaining ties are broken on the row's own values
    # so the choice is deterministic.
    order = F.struct(
        F.col("edited_at").isNotNull().alias("edited"),
        F.col("edited_at"),
        F.col("received_at"),
        F.coalesce("content", F.lit("")).alias("c"),
        F.coalesce("reply_to_id", F.lit(-1)).alias("r"),
        F.col("author"),
        F.col("channel_id"),
        F.col("author_id"),
        F.col("sent_at"),
    )
    return (
        chat.groupBy("message_id")
        .agg(
            F.max_by(F.struct(*cols), order).alias("m"),
            (F.count_distinct("edited_at") + F.max(F.col("edited_at").isNull().cast("int"))).alias("versions"),
            F.count("*").alias("copies"),
        )
        .select("message_id", "m.*", F.col("versions").cast("bigint"), "copies")
    )


def route_counts_daily(routes: DataFrame) -> DataFrame:
    return routes.groupBy(utc_date("sent_at").alias("day"), "route").agg(
        F.count("*").alias("messages"), F.count_distinct("author_id").alias("authors")
    )


def top_authors(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most messages (ties by smaller id), named by their latest
    sent message. ``limit`` after ``orderBy`` plans as a per-task top-k plus a merge."""
    per_author = messages.groupBy("author_id").agg(
        F.count("*").alias("messages"), F.max_by("author", F.struct("sent_at", "message_id")).alias("author")
    )
    top = per_author.orderBy(F.desc("messages"), F.asc("author_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("author_id")))
    return top.select(rank.cast("int").alias("rank"), "author_id", "messages", "author")


def unknown_commands_top(routes: DataFrame, k: int = 20) -> DataFrame:
    counts = routes.where(F.col("route") == "unknown_command").groupBy("command").agg(F.count("*").alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("command")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("command")))
    return top.select(rank.cast("int").alias("rank"), "command", "messages")


def report_requests_monthly(routed_messages: DataFrame) -> DataFrame:
    return (
        routed_messages.where(F.col("route").isin("gold_yearly_max", "silver_yearly_max"))
        .groupBy(utc_month("sent_at").alias("month"), "channel_id", "route")
        .agg(F.count("*").alias("requests"), F.count_distinct("author_id").alias("authors"))
    )


def author_sessions(messages: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions per author split by idle gaps longer than ``gap_minutes``; skew-safe."""
    s = sessions(messages.select("author_id", "sent_at", "message_id"), ["author_id"], "sent_at", ["message_id"], gap_minutes * 60)
    return s.groupBy("author_id", "session_start").agg(F.max("sent_at").alias("session_end"), F.count("*").alias("messages"))


def delivery_delay_daily(chat: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Daily delivery delay: exact nearest-rank p50/p95, max and the late count.

    The percentiles come from a range-partitioned rank (``sequences.nearest_rank``), so a
    day holding a large share of all messages is still spread over many tasks."""
    msgs = original_messages(chat, ["sent_at", "received_at"]).select(
        utc_date("sent_at").alias("day"), "message_id", seconds_between("received_at", "sent_at").alias("delay")
    )
    totals = msgs.groupBy("day").agg(
        F.count("*").alias("messages"), F.max("delay").alias("max_s"), F.count(F.when(F.col("delay") > late_seconds, 1)).alias("late")
    )
    pct = nearest_rank(msgs, "day", "delay", "message_id", [0.5, 0.95])
    return totals.join(pct.drop("n"), "day").select(
        "day", "messages", F.col("p50").alias("p50_s"), F.col("p95").alias("p95_s"), "max_s", "late"
    )


def approx_distinct_authors_daily(messages: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Exact message counts and distinct authors per UTC day by a HyperLogLog sketch, which is
    exact for days with few authors."""
    return messages.groupBy(utc_date("sent_at").alias("day")).agg(
        F.count("*").alias("messages"), F.hll_sketch_estimate(F.hll_sketch_agg("author_id", log2_buckets)).alias("authors")
    )


def reconcile_published(payloads: DataFrame, records: DataFrame) -> DataFrame:
    """Multiset comparison of published payload bytes and topic values. Both sides are
    counted per value before the join, so a hot payload is one row on each side."""
    pub = payloads.groupBy("value").agg(F.count("*").alias("published"))
    top = records.where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("in_topic"))
    j = pub.join(top, "value", "full_outer")
    p = F.coalesce("published", F.lit(0)).cast("bigint")
    t = F.coalesce("in_topic", F.lit(0)).cast("bigint")
    return j.select(
        "value",
        p.alias("published"),
        t.alias("in_topic"),
        F.greatest(p - t, F.lit(0)).cast("bigint").alias("missing"),
        F.greatest(t - p, F.lit(0)).cast("bigint").alias("unexplained"),
    )
