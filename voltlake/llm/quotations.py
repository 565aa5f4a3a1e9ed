"""Rebuild conversations from messages that quote what they answer.

Quoted lines start with one ">" per level.  Each message is split into its own
text and the passages it quotes, level by level.  A reply is linked to the
original whose own text is its first quoted level and, if it quotes more, whose
first quoted level is its second; failing that, to one whose own text matches;
failing that, to the one that most of the quoted lines and sentences, by length,
were last seen in.  All are compared by a digest after white space is normalised.  Following
the links gives each message its conversation and its place in reply order,
without any quotation left in it.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import written

MOST_LEVELS = 100
"""Lines quoted deeper than this count as quoted this deep."""

_MARKS = re.compile("(?:> ?)+")
_BORDERS = re.compile(r"\n|(?<=[.!?])\s+")


def quote_levels(text: str) -> list[str]:
    """A message's own text, then the passage quoted at each level, without quotation marks."""
    levels: list[list[str]] = [[]]
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        depth = min(marks.group().count(">"), MOST_LEVELS) if marks else 0
        levels.extend([] for _ in range(depth + 1 - len(levels)))
        levels[depth].append(line[marks.end() :] if marks else line)
    return ["\n".join(lines).strip() for lines in levels]


def _plain(text: str) -> str:
    return " ".join(text.split())


def _digest(*plain: str) -> bytes:
    return hashlib.blake2b("\n".join(plain).encode(), digest_size=16).digest()


def _passages(text: str) -> list[str]:
    """The distinct lines and sentences of a text."""
    return [p for p in dict.fromkeys(map(_plain, _BORDERS.split(text))) if p]


PARSED = (
    "struct<body: string, quoted: bigint, own_wholes: array<binary>, own_passages: array<binary>, "
    "quoted_wholes: array<binary>, quoted_passages: array<struct<key: binary, size: bigint>>>"
)
"""A message's own text, a number for what it quotes, and digests of both.

The wholes are the text with what it quotes, then the text alone.
"""


def _parse(text: str | None) -> dict:
    own, quoted, deeper = (list(map(_plain, levels := quote_levels(text or ""))) + ["", ""])[:3]
    found = {"body": levels[0]}
    if own:
        found |= {"own_wholes": [_digest(own, quoted), _digest(own)], "own_passages": list(map(_digest, _passages(levels[0])))}
    if quoted:
        wholes = [_digest(quoted, deeper), _digest(quoted)]
        parts = [{"key": _digest(p), "size": len(p)} for p in _passages(levels[1])]
        found |= {"quoted": int.from_bytes(wholes[0][:8], "big", signed=True), "quoted_wholes": wholes, "quoted_passages": parts}
    return found


def _latest_originals(rows: DataFrame) -> DataFrame:
    """The quoting rows with ``parent_id``, the last original before them that has their key.

    Rows are dealt out by ranges of key and id, so a key that very many messages
    share is spread over several tasks; each range starts with the last original
    of the ranges before it.
    """
    dealt = written(rows.repartitionByRange("key", "id").withColumn("part", F.spark_partition_id()), "passages")
    original = F.when(F.col("original"), F.struct("key", "id"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy("part").agg(F.max(original).alias("last")).select("part", F.max("last").over(before).alias("carried"))
    upto = Window.partitionBy("part").orderBy("key", "id", "original").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = dealt.withColumn("seen", F.last(original, ignorenulls=True).over(upto)).filter("NOT original").join(F.broadcast(carried), "part")
    latest = seen.withColumn("seen", F.coalesce("seen", "carried")).filter("seen.key = key")
    return latest.select("id", "quoted", "size", F.col("seen.id").alias("parent_id"))


def _parents(parsed: DataFrame) -> DataFrame:
    """``id``, ``quoted`` and ``parent_id`` of the messages that quote something known.

    Most replies quote a whole message, which two digests tell.  Lines and
    sentences are compared for the other replies only, and only with originals
    that hold one of them.
    """
    nothing = F.lit(None).cast("bigint")
    original = lambda keys: parsed.select(
        F.explode(keys).alias("key"), "id", nothing.alias("quoted"), nothing.alias("size"), F.lit(True).alias("original")
    )
    quoting = parsed.filter("quoted IS NOT NULL")
    # The first digest, which includes what the original quotes, says more than the second.
    wholes = quoting.select("id", "quoted", F.posexplode("quoted_wholes").alias("place", "key")).select(
        "key", "id", "quoted", (-F.col("place")).cast("bigint").alias("size"), F.lit(False).alias("original")
    )
    by_whole = _latest_originals(original("own_wholes").unionByName(wholes)).groupBy("id", "quoted").agg(F.max_by("parent_id", "size").alias("parent_id"))
    by_whole = written(by_whole, "whole-quotations")

    rest = quoting.join(by_whole, ["id", "quoted"], "left_anti")
    passages = written(rest.select("id", "quoted", F.inline("quoted_passages")).withColumn("original", F.lit(False)), "partial-quotations")
    holding = original("own_passages").join(passages.select("key").distinct(), "key", "left_semi")
    votes = _latest_originals(holding.unionByName(passages)).groupBy("id", "quoted", "parent_id").agg(F.sum("size").alias("size"))
    by_passage = votes.groupBy("id", "quoted").agg(F.max(F.struct("size", "parent_id")).alias("best")).select("id", "quoted", "best.parent_id")
    return by_whole.unionByName(by_passage)


def _parsed(messages: DataFrame, id_column: str, text_column: str) -> DataFrame:
    digests = pa.list_(pa.binary())
    sized = pa.list_(pa.struct({"key": pa.binary(), "size": pa.int64()}))
    kind = pa.struct(
        {"body": pa.string(), "quoted": pa.int64(), "own_wholes": digests, "own_passages": digests, "quoted_wholes": digests, "quoted_passages": sized}
    )
    parse = F.arrow_udf(lambda texts: pa.array([_parse(t) for t in texts.to_pylist()], kind), PARSED).asNondeterministic()
    return written(messages.select(F.col(id_column).alias("id"), parse(F.col(text_column)).alias("found")).select("id", "found.*"), "messages")


def link_replies(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """``id``, ``body`` (the text without quotations) and ``parent_id`` of every message.

    Ids must grow with time, as only an earlier message can be answered; of
    several equal originals the latest before the reply is taken.  A message that
    quotes nothing known has no parent.  A null text gives an empty body.  Rows
    that repeat an id stay separate; other columns are ignored.
    """
    parsed = _parsed(messages, id_column, text_column)
    return parsed.join(_parents(parsed), ["id", "quoted"], "left").select("id", "body", "parent_id")


def conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """Every message with its ``conversation_id``, ``position`` and ``body``.

    The conversation is named by its first message, and ``position`` counts the
    replies from there; order by position and id to read it.  Each round doubles
    the distance that links span, so their number grows with the logarithm of
    the longest exchange, and a link that reached a first message takes no
    further part.  Of rows that repeat an id, one that quotes nothing known
    starts at position 0.
    """
    parsed = _parsed(messages, id_column, text_column)
    parents = written(_parents(parsed), "replies")
    going = written(parents.groupBy("id").agg(F.min("parent_id").alias("top"), F.lit(1).alias("steps")), "links")
    ended = going.limit(0)
    while not going.isEmpty():
        known = ended.withColumn("at_top", F.lit(True)).unionByName(going.withColumn("at_top", F.lit(False)))
        further = known.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"), "at_top")
        longer = written(
            going.join(further, "top", "left").select(
                "id",
                F.coalesce("next", "top").alias("top"),
                (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                F.coalesce("at_top", F.lit(True)).alias("at_top"),
            ),
            "links",
        )
        ended = ended.unionByName(longer.filter("at_top").drop("at_top"))
        going = longer.filter("NOT at_top").drop("at_top")
    placed = parents.join(ended, "id")
    return parsed.select("id", "quoted", "body").join(placed, ["id", "quoted"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("top", "id").alias("conversation_id"),
        F.coalesce("steps", F.lit(0)).cast("int").alias("position"),
        "parent_id",
        "body",
    )
