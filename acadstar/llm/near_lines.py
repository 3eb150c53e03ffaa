"""Lines that nearly repeat an earlier line, by an exact set-similarity join.

The tokens of a line are its distinct five-word sequences. Equal lines are one
type, which the first of them stands for. Tokens are put in one global order,
those of rare words first and frequent ones last; two sets as similar as
MIN_PERCENT must then share a token within a short prefix of each, not too late
in either (positional filter), and be of similar size (length filter). What
passes is compared in full.

Every type first meets the earliest type of each token it shares, so a crowd
of near repeats is settled in one linear step; the types left over then meet
all earlier ones. So a line goes exactly if an earlier line is like it, whether
that one stays or not.

Lines of one to four words are too short for that: honest short sentences
repeat too. They stay, unless every longer line of their text goes. What is
then left is no text but the gaps between repeats, so those short lines that
equal an earlier line go with the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acadstar.llm.text import SHINGLE_WORDS, let
from acadstar.session import materialize

MIN_PERCENT = 75
# Words and sequences are counted by their hashes modulo this number: tables of a fixed size at any corpus size.
BUCKETS = 1 << 16
# A token is a hash of this many bits below its level; five word hashes add up to no more.
TOKEN_BITS = 56
# The highest level of a word; five of them stay below FREQUENT, the levels of sequences known to be frequent.
WORD_LEVELS = 18
FREQUENT = range(91, 128)
# Rows of a few numbers that a task can hold beside its own work.
BROADCAST_ROWS = 500_000


def within_memory(stored: DataFrame) -> DataFrame:
    """A written table of narrow rows, marked to be sent to every task if it is small. Else Spark shuffles both sides."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def line_words(line: Column) -> Column:
    """What single spaces separate, without the empty parts."""
    return F.array_remove(F.split(line, " "), "")


def word_hash(word: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(word), 64 - TOKEN_BITS + 3)


def bucket(value: Column) -> Column:
    return value.bitwiseAND(BUCKETS - 1).cast("int")


def starts(of_words: Column) -> Column:
    """Where the five-word sequences of a line start, if it has five words or more."""
    return F.sequence(F.lit(0), F.size(of_words) - SHINGLE_WORDS)


def tokens(of_words: Column) -> Column:
    """Distinct hashes of the five-word sequences of a line."""
    def windows(h: Column) -> Column:
        return F.transform(starts(h), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE_WORDS)]))
    return F.array_distinct(let(F.transform(of_words, lambda w: F.xxhash64(w)), windows))


def identified(docs: DataFrame) -> DataFrame:
    """doc (the whole row) and what tells rows apart: _id (a null id is the least long) and _hash of the text."""
    return docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("_hash"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("_id"))


def worded_lines(docs: DataFrame) -> DataFrame:
    """_id, _hash, line and words of every line that has words."""
    lines = docs.select("_id", "_hash", F.posexplode(F.split("doc.text", "\n", -1)).alias("line", "_text"))
    return lines.select("_id", "_hash", "line", line_words(F.col("_text")).alias("words")).where(
        F.size("words") > 0)


def rarity_levels(lines: DataFrame) -> tuple[Column, Column]:
    """Arrays with a level for each bucket of words, and for each bucket of sequences that holds a frequent one (else 0)."""
    # A row for each sequence keeps the hashing in generated code; nothing here needs them line by line.
    places = lines.where(F.size("words") >= SHINGLE_WORDS).select("words", F.explode(starts(F.col("words"))).alias("i"))
    hashes = [word_hash(F.get("words", F.col("i") + k)) for k in range(SHINGLE_WORDS)]
    seen = places.select(F.explode(F.array(bucket(hashes[0]), bucket(sum(hashes[1:], hashes[0])) + BUCKETS)).alias("bucket"))
    counts = np.zeros(2 * BUCKETS)
    for row in seen.groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    words, sequences = counts[:BUCKETS], counts[BUCKETS:]
    of_words = np.clip(np.log2(np.maximum(words, 1) / max(words.sum(), 1)) + WORD_LEVELS, 0, WORD_LEVELS)
    # More than chance puts into one bucket.
    usual = sequences.mean() + 5 * sequences.mean() ** 0.5 + 8
    frequent = np.clip(FREQUENT[0] + 3 * np.log2(np.maximum(sequences, 1) / usual), FREQUENT[0], FREQUENT[-1])
    return tuple(F.split(F.lit(",".join(map(str, levels.astype(int).tolist()))), ",").cast("array<long>")
                 for levels in (of_words, np.where(sequences > usual, frequent, 0)))


def ordered_tokens(of_words: Column, word_levels: Column, frequent: Column) -> Column:
    """The distinct tokens of a line in the global order, which their upper bits hold."""
    def leveled(h: Column) -> Column:
        return F.shiftleft(F.get(word_levels, bucket(h)), TOKEN_BITS).bitwiseOR(h)

    def token(v: list[Column]) -> Column:
        # The sum of five values has the sum of their levels above that of their hashes.
        return let(sum(v[1:], v[0]), lambda total: F.shiftleft(
            F.greatest(F.shiftrightunsigned(total, TOKEN_BITS), F.get(frequent, bucket(total))), TOKEN_BITS).bitwiseOR(
            F.shiftrightunsigned(F.xxhash64(*v), 64 - TOKEN_BITS)))

    def windows(v: Column) -> Column:
        return F.transform(starts(v), lambda i: token([F.get(v, i + k) for k in range(SHINGLE_WORDS)]))

    hashes = F.transform(of_words, word_hash)
    return F.sort_array(F.array_distinct(let(F.transform(hashes, leveled), windows)))


def sketch(tokens: Column) -> list[Column]:
    """256 bits in four numbers. Each token turns one over, so two sets differ in at least as many tokens as bits."""
    def part(k: int) -> Column:
        own = F.filter(tokens, lambda t: F.shiftrightunsigned(t, 6).bitwiseAND(3) == k)
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(F.call_function(
            "shiftleft", F.lit(1).cast("long"), t.bitwiseAND(63).cast("int"))))
    return [part(k).alias(f"bits{k}") for k in range(4)]


def similar(pairs: DataFrame, types: DataFrame, docs: DataFrame) -> DataFrame:
    """The types `e` of the pairs (e, p) whose full token sets are as similar as MIN_PERCENT.

    Most pairs fail, so they first meet as sketches, a small part of the size.
    """
    pairs = materialize(pairs.select("e.type", F.col("p.type").alias("other")).distinct(), "near-lines")
    wanted = materialize(pairs.select("type").union(pairs.select("other")).distinct().join(types, "type")
                         .select("type", "first.*"), "near-lines")
    sets = materialize(
        docs.select("_id", "_hash", "doc.text").join(within_memory(wanted), ["_id", "_hash"])
        .select("type", tokens(line_words(F.get(F.split("text", "\n", -1), F.col("line")))).alias("set"))
        .dropDuplicates(["type"]).select("type", "set", F.size("set").alias("n"), *sketch(F.col("set"))), "near-lines")

    def both(pairs: DataFrame, *columns: str) -> DataFrame:
        side = F.struct("n", *columns)
        return (pairs.join(sets.select("type", side.alias("x")), "type")
                .join(sets.select(F.col("type").alias("other"), side.alias("y")), "other"))

    bits = [f"bits{k}" for k in range(4)]
    apart = sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in bits), F.lit(0))
    n = F.col("x.n") + F.col("y.n")
    likely = materialize(both(pairs, *bits).where(apart * (100 + MIN_PERCENT) <= (100 - MIN_PERCENT) * n)
                         .select("type", "other"), "near-lines")
    return (both(likely, "set").select("type", n.alias("n"), F.size(F.array_intersect("x.set", "y.set")).alias("common"))
            .where(100 * F.col("common") >= MIN_PERCENT * (F.col("n") - F.col("common"))).select("type").distinct())


def may_match(x: str, y: str) -> Column:
    """Length and positional filters for two prefix entries: n is the set's size, pos counts from 0.

    The first token that two similar sets share has enough tokens from there on in both.
    """
    nx, ny, px, py = (F.col(f"{a}.{b}") for b in ("n", "pos") for a in (x, y))
    return ((100 * F.least(nx, ny) >= MIN_PERCENT * F.greatest(nx, ny))
            & ((100 + MIN_PERCENT) * F.least(nx - px, ny - py) >= MIN_PERCENT * (nx + ny)))


def prefixes(lines: DataFrame) -> DataFrame:
    """token, type, pos (from 0) and n (size of the set) of the rarest tokens of every line: any similar set has one of them."""
    levels = rarity_levels(lines)
    n = F.size("tokens")
    return (lines.where(F.size("words") >= SHINGLE_WORDS)
            .select(F.xxhash64("words").alias("type"), ordered_tokens(F.col("words"), *levels).alias("tokens"))
            .select("type", n.alias("n"), F.posexplode(F.slice(
                "tokens", F.lit(1), n - F.ceil(n * MIN_PERCENT / 100).cast("int") + 1)).alias("pos", "token")))


def judged_lines(docs: DataFrame) -> DataFrame:
    """_id, _hash, line (from 0), short and repeats of every line that has words.

    Takes the columns of `identified`. A line that is short (under five words) repeats only an equal one.
    """
    parsed = worded_lines(docs)
    lines = materialize(parsed.select("_id", "_hash", "line", (F.size("words") < SHINGLE_WORDS).alias("short"),
                                      F.xxhash64("words").alias("type")), "near-lines")
    types = materialize(lines.groupBy("type").agg(F.min(F.struct("_id", "_hash", "line")).alias("first")), "near-lines")

    # Most tokens belong to one type. All are brought together once, and only those of several types go on.
    met = Window.partitionBy("token").orderBy("type")
    shared = materialize(
        prefixes(parsed).withColumns({"least": F.first("type").over(met), "next": F.lead("type").over(met)})
        .where("least <> type OR next <> type").select("token", "type", "n", "pos").distinct(), "near-lines")
    entries = materialize(shared.join(types, "type").select(
        "token", F.struct("first", "type", "n", "pos").alias("e")), "near-lines")

    earliest = entries.groupBy("token").agg(F.min("e").alias("p"))
    earlier = lambda late, others: late.join(others, "token").where("e.first > p.first").where(may_match("e", "p"))
    settled = materialize(similar(earlier(entries, earliest), types, docs), "near-lines")
    left = entries.join(settled, F.col("e.type") == settled["type"], "left_anti")
    late = similar(earlier(left, entries.select("token", F.col("e").alias("p"))), types, docs)
    alike = settled.unionByName(late).withColumn("alike", F.lit(True))

    repeats = F.col("alike").isNotNull() | (F.struct("_id", "_hash", "line") != F.col("first"))
    return (lines.select("_id", "_hash", "line", "short", "type").join(types, "type").join(alike, "type", "left")
            .select("_id", "_hash", "line", "short", repeats.alias("repeats")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """_id, _hash and removed_lines (sorted, from 0) of texts that lose lines. Takes the columns of `identified`."""
    short, repeats = F.col("short"), F.col("repeats")
    texts = judged_lines(docs).groupBy("_id", "_hash").agg(
        F.collect_set(F.when(repeats & ~short, F.col("line"))).alias("long"),
        F.collect_set(F.when(repeats & short, F.col("line"))).alias("gaps"),
        F.bool_and(repeats | short).alias("spent"))
    removed = F.when(F.col("spent"), F.concat("long", "gaps")).otherwise(F.col("long"))
    return texts.where("size(long) > 0").select("_id", "_hash", F.sort_array(removed).alias("removed_lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc, text and removed_lines of every row: the row as it was, what is left of its text, and what went.

    removed_lines is an array<int> of line numbers from 0. Columns of `docs`
    other than doc_id and text play no part and may have any name.

    Lines count in the order of doc_id, then of their place in the text.
    Lines of one to four words stay while a longer line of their text does;
    blank lines, null and empty texts always stay. Rows equal in doc_id and
    text are treated alike; a null doc_id comes first.
    """
    known = identified(docs)
    gone = materialize(repeated_lines(known), "near-lines")
    rest = F.array_join(F.filter(F.split("doc.text", "\n", -1), lambda x, i: ~F.array_contains("removed_lines", i)), "\n")
    return known.join(within_memory(gone), ["_id", "_hash"], "left").select(
        "doc", F.when(F.col("removed_lines").isNull(), F.col("doc.text")).otherwise(rest).alias("text"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
