"""Rebuilding conversations from messages that quote each other.

Mail and forum replies repeat earlier messages behind ``>`` marks. All that a
reply quotes, with the deeper quotes in it, is hashed and looked up among whole
earlier messages; the latest one found is the one replied to. Only quotes that
leave something out are looked up line by line. Conversations follow from these links,
in reply order and without the quotes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockpanel.operators.ranking import materialize

from .storage import stored

_MARKS = re.compile(r"(?:[ \t]*>)+[ ]?")
_PASSAGES = "struct<own: string, written: array<binary>, asked: binary, passages: array<struct<level: int, words: string>>>"


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """A message without its quotes, and all its lines as ``(quote level, normalised words)``.

    The level is the number of ``>`` marks before the line. Normalised means
    lower case with single spaces; lines without words are left out.
    """
    own, passages = [], []
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        rest = line[marks.end() :] if marks else line
        if not level:
            own.append(line)
        if words := " ".join(rest.lower().split()):
            passages.append((level, words))
    return "\n".join(own).strip(), passages


def passage_keys(passages: list[tuple[int, str]], above: int = 0) -> list[bytes]:
    """Hashes of the lines from level ``above`` down to each deeper level.

    The last key of what a reply quotes (``above=1``) is among the keys of the
    message it quotes, also where the reply leaves out that message's deepest quotes.
    """
    levels: dict[int, list[str]] = {}
    for level, words in passages:
        if level >= above:
            levels.setdefault(level - above, []).append(words)
    whole, keys = hashlib.blake2b(digest_size=12), []
    for level in sorted(levels):
        whole.update("\n".join([f"\n{level}", *levels[level]]).encode("utf-8", "replace"))
        keys.append(whole.digest())
    return keys


def _split(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
    shape = pa.struct([("own", pa.string()), ("written", pa.list_(pa.binary())), ("asked", pa.binary()), ("passages", pa.list_(pa.struct([("level", pa.int32()), ("words", pa.string())])))])
    for texts in column:
        found = [split_quotes(t.as_py()) for t in texts]
        yield pa.array(
            [
                {"own": own, "written": passage_keys(p), "asked": (passage_keys(p, 1) or [None])[-1], "passages": [{"level": n, "words": w} for n, w in p]}
                for own, p in found
            ],
            shape,
        )


def _latest_earlier(asked: DataFrame, written: DataFrame) -> DataFrame:
    """The rows of ``asked`` with ``o``, the latest earlier message in ``written`` with the same ``key``.

    Both have ``key, sent, message_id``. All rows are sorted once and each takes
    the last writer before it, so a key that very many share is spread over
    tasks and costs no more than others.
    """
    extra = [c for c in asked.columns if c not in ("key", "sent", "message_id")]
    writer = F.struct("sent", "message_id")
    rows = asked.withColumn("w", F.lit(None).cast(written.select(writer.alias("w")).schema["w"].dataType)).unionByName(
        written.select("key", "sent", "message_id", writer.alias("w")), allowMissingColumns=True
    )
    # A message's questions come before what it wrote, so none finds itself.
    order = ["key", "sent", "message_id", F.col("w").isNotNull()]
    placed = materialize(rows.orderBy(*order).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("part", "key").orderBy("sent", "message_id", F.col("w").isNotNull())
    near = placed.withColumn("near", F.last("w", ignorenulls=True).over(before)).where("w is null")
    # One element per sort partition: the last writer of its last key, for the partitions that go on with that key.
    ends = placed.where("w is not null").groupBy("part").agg(F.max(F.struct("key", "w")).alias("end"))
    ends = ends.agg(F.collect_list(F.struct("part", F.col("end.key").alias("key"), F.col("end.w").alias("w"))).alias("ends"))
    carried = F.array_max(F.transform(F.filter("ends", lambda e: (e["key"] == F.col("key")) & (e["part"] < F.col("part"))), lambda e: e["w"]))
    found = near.crossJoin(F.broadcast(ends)).withColumn("o", F.coalesce("near", carried))
    return found.where("o is not null").select("key", "sent", "message_id", *extra, "o")


def _roots(parents: DataFrame) -> DataFrame:
    """``message_id, root, depth`` by doubling: each round a message jumps as far again as it has come."""
    jumps = materialize(parents.select("message_id", F.coalesce("parent_id", "message_id").alias("root"), F.col("parent_id").isNotNull().cast("long").alias("depth")))
    while True:
        above = jumps.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        if jumps.join(above, "root").where("next != root").isEmpty():
            return jumps
        jumps = materialize(jumps.join(above, "root").select("message_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth")))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations from ``message_id, sent, role, text``, in reply order and without quotes.

    Returns one row per message: ``conversation_id`` (the message that began
    it), ``depth`` (replies above this one, the order within a conversation),
    ``message_id``, ``parent_id`` (null for the first), ``role`` and ``text``.

    A message answers the latest earlier one, by ``sent`` and then id, whose
    text and quotes it quotes whole; the deepest quotes may be missing. Where
    there is none, each quoted line is looked up among the lines that messages
    wrote, and of the latest earlier messages found so the one with the most
    quoted characters is answered, the latest of equals. Deeper levels belong to
    what was quoted there already and count only where no line quoted once is found. Rows without an id are left out, repeated
    ids count as one message (with the smallest other values), and a null text
    is an empty message. A message that quotes nothing known begins a
    conversation.
    """
    # Quotes become hashes before anything is shuffled, so only own words travel.
    split = messages.select("message_id", "sent", "role", F.arrow_udf(_split, _PASSAGES)("text").alias("parts"))
    hashed = F.transform("parts.passages", lambda p: F.struct(p["level"].alias("level"), F.xxhash64(p["words"]).alias("passage"), F.length(p["words"]).alias("size")))
    message = F.struct("sent", "role", F.col("parts.own").alias("text"), "parts.written", "parts.asked", hashed.alias("lines"))
    once = split.where("message_id is not null").groupBy("message_id").agg(F.min(message).alias("m"))
    read = stored(once.select("message_id", "m.*"), "messages")
    keys = read.select("message_id", "sent", F.explode("written").alias("key"))
    asked = read.where("asked is not null").select("message_id", "sent", F.col("asked").alias("key"))
    whole = stored(_latest_earlier(asked, keys).select("message_id", F.col("o.message_id").alias("parent_id")), "whole-quotes")

    partial = read.where("asked is not null").join(whole, "message_id", "left_anti").select("message_id", "sent", F.inline("lines"))
    partial = stored(partial.where("level > 0").withColumnRenamed("passage", "key"), "partial-quotes")
    written = read.select("message_id", "sent", F.inline("lines")).where("level = 0").select("message_id", "sent", F.col("passage").alias("key")).distinct()
    written = stored(written.join(partial.select("key").distinct(), "key", "left_semi"), "quoted-lines")
    candidates = _latest_earlier(partial, written).select("message_id", "o").distinct()
    # A candidate counts with all its quoted lines, also those that a later message wrote again.
    votes = (
        partial.select("message_id", "key", "level", "size").join(candidates, "message_id").withColumn("writer", F.col("o.message_id"))
        .join(written.select(F.col("message_id").alias("writer"), "key"), ["writer", "key"])
        .groupBy("message_id", "o").agg(F.min("level").alias("level"), F.sum("size").alias("size"))
    )
    best = votes.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "size", "o")).alias("best"))
    found = whole.union(best.select("message_id", F.col("best.o.message_id")))
    parents = materialize(read.select("message_id").join(found, "message_id", "left"))
    links = stored(parents.join(_roots(parents), "message_id"), "replies")
    return read.join(links, "message_id").select(F.col("root").alias("conversation_id"), "depth", "message_id", "parent_id", "role", "text")
