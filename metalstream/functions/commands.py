"""Command parsing and routing of chat messages, as column expressions.

The bot splits a message at its first space (U+0020 only; nothing is trimmed and case
matters) into a command and an option, then picks a route; the first matching rule wins:

1. the whole content is the ping word: ``ping``
2. no space: ``malformed``
3. greeting command with the greeting word as option: ``greeting``
4. gold command with the yearly-max option: ``gold_yearly_max``
5. silver command with the yearly-max option: ``silver_yearly_max``
6. greeting, gold or silver command with any other option: ``unknown_option``
7. topic command with the archive option: ``archive``
8. topic command with any other option, even empty: ``publish``
9. anything else: ``unknown_command``
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTES = (
    "ping",
    "malformed",
    "greeting",
    "gold_yearly_max",
    "silver_yearly_max",
    "unknown_option",
    "archive",
    "publish",
    "unknown_command",
)


@dataclass(frozen=True)
class Vocabulary:
    """The command words, a parameter of every routing job. Korean deployments use
    hello=안녕, gold=금, silver=은, topic=주제 and yearly_max=연간최고."""

    ping: str = "ping"
    hello: str = "hello"
    gold: str = "gold"
    silver: str = "silver"
    topic: str = "topic"
    yearly_max: str = "yearly-max"
    archive: str = "s3"


def _space_at(content: Column) -> Column:
    return F.locate(" ", content)


def command_of(content: Column) -> Column:
    """Text before the first space; null without a space. Null content counts as empty."""
    c = F.coalesce(content, F.lit(""))
    pos = _space_at(c)
    return F.when(pos > 0, c.substr(F.lit(1), pos - 1))


def option_of(content: Column) -> Column:
    """Text after the first space, verbatim; null without a space."""
    c = F.coalesce(content, F.lit(""))
    pos = _space_at(c)
    return F.when(pos > 0, c.substr(pos + 1, F.length(c) + 1))


def route_of(content: Column, vocab: Vocabulary = Vocabulary()) -> Column:
    c = F.coalesce(content, F.lit(""))
    cmd = command_of(content)
    opt = option_of(content)
    return (
        F.when(c == vocab.ping, "ping")
        .when(_space_at(c) == 0, "malformed")
        .when((cmd == vocab.hello) & (opt == vocab.hello), "greeting")
        .when((cmd == vocab.gold) & (opt == vocab.yearly_max), "gold_yearly_max")
        .when((cmd == vocab.silver) & (opt == vocab.yearly_max), "silver_yearly_max")
        .when(cmd.isin(vocab.hello, vocab.gold, vocab.silver), "unknown_option")
        .when((cmd == vocab.topic) & (opt == vocab.archive), "archive")
        .when(cmd == vocab.topic, "publish")
        .otherwise("unknown_command")
    )
