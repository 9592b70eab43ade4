"""Link quotations in messages to the messages they quote, and rebuild the conversations.

A line's quote level is the number of ``>`` marks before it. The lines of one level together are what an
earlier message said itself, so their normalised hash joins them to it. Where only a part was quoted, the
hashes of single lines and sentences do. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notarium.llm.columns import bound
from notarium.session import cut_lineage

QUOTE_MARKS = r"^(?:[ \t]*>)+"
ATTRIBUTION = r"^(On|Am|Le|El) .+ (wrote|schrieb|a écrit|escribió) ?:\s*$"


def _lines(text: Column) -> Column:
    """The lines of a message as (level, text), without quote marks and attribution lines."""
    marks = lambda line: F.regexp_extract(line, QUOTE_MARKS, 0)
    split = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(marks(line), "[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE_MARKS + " ?", "").alias("text"),
    ))
    return F.filter(split, lambda line: ~line["text"].rlike(ATTRIBUTION))


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _passage_hash(lines: Column) -> Column:
    """Hash of a passage whatever its case, line breaks and white space; null if it has no text."""
    plain = _plain(F.array_join(lines, " "))
    return F.when(plain != "", F.sha2(plain, 256))


def _piece_hashes(lines: Column, level: Column) -> Column:
    """Hashes of the different lines of a level and of its sentences, which stay the same when lines are wrapped anew.

    A sentence ends at its full stop, an empty line or a line of another level.
    """
    own = F.transform(lines, lambda line: F.when(line["level"] == level, line["text"]).otherwise(""))
    sentences = F.split(F.array_join(own, "\n"), r"(?<=[.!?])\s+|\n\s*\n")
    plain = F.array_remove(F.array_distinct(F.transform(F.concat(own, sentences), _plain)), "")
    return F.transform(plain, lambda piece: F.xxhash64(piece))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """(message_id, thread, position, own_text, own_hash, own_pieces, quotes) of every message.

    ``own_text`` is what is left without quotes; ``quotes`` has (level, hash, pieces) of each quoted level.
    """
    at = lambda lines, level: F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["text"])
    parsed = lambda lines: F.struct(
        F.regexp_replace(F.array_join(at(lines, F.lit(0)), "\n"), r"^\s+|\s+$", "").alias("own_text"),
        _passage_hash(at(lines, F.lit(0))).alias("own_hash"),
        _piece_hashes(lines, F.lit(0)).alias("own_pieces"),
        F.transform(
            F.filter(F.array_distinct(F.transform(lines, lambda line: line["level"])), lambda level: level > 0),
            lambda level: F.struct(
                level.alias("level"), _passage_hash(at(lines, level)).alias("hash"), _piece_hashes(lines, level).alias("pieces")
            ),
        ).alias("quotes"),
    )
    return messages.select("message_id", "thread", "position", bound(_lines(F.col("text")), parsed).alias("p")).select(
        "message_id", "thread", "position", "p.*"
    )


def link_quotes(parsed: DataFrame) -> DataFrame:
    """(message_id, parent_id, level): the message that each message replies to, where it quotes one.

    A passage links to the first message of its thread that said the same, if that came before; failing
    that, to the earlier message that has most of its lines and sentences, the first of several. The least
    nested passage that links names the parent; a higher level means that nearer ones were edited.
    """
    said = parsed.where("own_hash is not null").groupBy(F.col("thread").alias("of"), F.col("own_hash").alias("hash")).agg(
        F.min(F.struct("position", "message_id")).alias("original")
    )
    quoted = parsed.select("message_id", "thread", "position", F.explode("quotes").alias("quote"))
    before = F.struct("position", "message_id") > F.col("original")
    found = quoted.join(said, quoted["thread"].eqNullSafe(said["of"]) & (quoted["quote.hash"] == said["hash"])).where(before)
    whole = cut_lineage(found.groupBy("message_id").agg(F.min(F.struct("quote.level", "original")).alias("nearest")), "whole-quotes")

    nearer = quoted.join(whole, "message_id", "left").where("nearest is null or quote.level < nearest.level")
    pieces = nearer.select("message_id", "thread", "position", "quote.level", F.explode("quote.pieces").alias("piece"))
    sources = parsed.select(
        F.col("thread").alias("of"), F.struct("position", "message_id").alias("original"), F.explode("own_pieces").alias("own_piece")
    )
    shared = pieces.join(sources, pieces["thread"].eqNullSafe(sources["of"]) & (pieces["piece"] == sources["own_piece"])).where(before)
    counted = shared.groupBy("message_id", "level", "original").agg(F.count("*").alias("n"))
    most = counted.groupBy("message_id").agg(F.min(F.struct("level", -F.col("n"), "original")).alias("nearest"))

    # A part is only looked for nearer than the nearest whole passage, so it goes first.
    links = whole.join(most.withColumnRenamed("nearest", "part"), "message_id", "full")
    of = lambda name: F.coalesce(F.col(f"part.{name}"), F.col(f"nearest.{name}"))
    return links.select("message_id", of("original.message_id").alias("parent_id"), of("level").alias("level"))


def _tops(links: DataFrame) -> DataFrame:
    """(message_id, top, depth) of all replies, from (message_id, parent_id).

    Every round replaces a message's top by that one's top, which doubles the steps covered; the number
    of rounds is the logarithm of the longest chain of replies. Messages that have reached the start of
    their conversation are set aside, so a round works only on those that are still on their way.
    """
    rising = links.select("message_id", F.col("parent_id").alias("top"), F.lit(1).cast("long").alias("depth"))
    arrived = rising.limit(0)
    while not rising.isEmpty():
        steps = arrived.withColumn("last", F.lit(True)).unionByName(rising.withColumn("last", F.lit(False)))
        further = steps.toDF("at", "further", "more", "last")
        risen = cut_lineage(rising.join(further, rising["top"] == further["at"], "left").select(
            "message_id", F.coalesce("further", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("last", F.lit(True)).alias("arrived"),
        ), "replies")
        arrived = arrived.unionByName(risen.where("arrived").drop("arrived"))
        rising = risen.where("not arrived").drop("arrived")
    return arrived


def _identified(messages: DataFrame) -> DataFrame:
    """The different rows of (message_id, thread, position, text), each with an id of its own.

    The first row with an id keeps it. Others that repeat it, and rows without one, get an id made from
    their content.
    """
    digest = F.sha2(F.to_json(F.struct("thread", "position", "text")), 256)
    rows = messages.select(F.col("message_id").cast("string"), "thread", "position", "text", digest.alias("digest"))
    same_id = Window.partitionBy(F.coalesce("message_id", "digest")).orderBy("digest")
    placed = rows.select("*", F.lag("digest").over(same_id).alias("before")).where("before is null or before != digest")
    own = F.when(F.col("before").isNull(), F.coalesce("message_id", "digest")).otherwise(F.concat_ws("#", "message_id", "digest"))
    return placed.select(own.alias("message_id"), "thread", "position", "text")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes, from (message_id, thread, position, text).

    Returns (conversation_id, depth, position, message_id, parent_id, text), a row per message: sorted by
    conversation, depth and position every message follows the one it replies to. A message that quotes
    nothing known begins a conversation. Null texts count as empty, and messages without a thread form one
    together. Only rows that are wholly equal count as one message: others that repeat a message_id, or
    have none, get an id made from their content.
    """
    parsed = cut_lineage(parse_quotes(_identified(messages)), "quotes")
    links = cut_lineage(link_quotes(parsed), "quote-links")
    placed = parsed.join(links.select("message_id", "parent_id"), "message_id", "left").join(_tops(links), "message_id", "left")
    return placed.select(
        F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "position", "message_id", "parent_id", F.col("own_text").alias("text"),
    )
