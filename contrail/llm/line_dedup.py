"""Drop lines that many documents repeat, such as licence texts and notices.

Lines are known by the hashes of their keys. Ranges of (hash, document) are dealt to tasks and sorted, so a line that a
third of all documents hold is spread over many tasks, and its holders stream past in order. What comes out is a bitmap
of the lines to keep for each document that loses some, and no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.frames import free_name, row_key, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
WORD_BITS = 64
# Lines with more than one in so many of all (line, document) pairs are common. There are at most so many of them.
COMMON_SHARE = 1000
KEY = ["hash", "second_hash"]


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What equal lines share: the line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _holders(docs: DataFrame, min_chars: int) -> DataFrame:
    """(hash, second_hash, doc, words): each long line's places in each document, as bits of 64-line words."""
    lines = docs.select(row_key().alias("doc"), F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    key = line_key(F.col("line"))
    # Two hashes of 64 bits: among a trillion lines, one alone would take some different lines for equal.
    long_lines = lines.where(F.char_length(key) >= min_chars).select(
        F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("second_hash"), "doc",
        F.floor(F.col("at") / WORD_BITS).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % WORD_BITS).alias("bits"),
    )
    ranged = long_lines.repartitionByRange(*KEY, "doc").sortWithinPartitions(*KEY, "doc", "word")
    words = ranged.groupBy(*KEY, "doc", "word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy(*KEY, "doc").agg(F.collect_list(F.struct("word", "bits")).alias("words"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc, n_dropped, keep) for each document that loses lines.

    A line whose key has at least min_chars code points and is found in at least min_docs documents stays
    only in the one with the largest doc_id, there as often as it occurs. doc is the row_key of the document. keep
    is an array of (word, bits): bit b of word w stands for line 64 w + b, counted from 0, and is 1 if the line stays. Words
    whose lines all stay are left out. Equal rows are one document; different texts under one doc_id are
    several, and all of them keep the line if the doc_id is the largest. A null doc_id is smaller than any other; among
    documents without one, a single one keeps the line.
    """
    holders = stored(_holders(docs, min_chars), "line-holders")
    repeated = stored(
        holders.groupBy(*KEY).agg(
            F.count("*").alias("n"), F.max("doc.id").alias("last_id"), F.max(F.when(F.col("doc.unnamed"), F.col("doc.print"))).alias("last_print")
        ).where(F.col("n") >= min_docs), "repeated-lines",
    )
    # At most COMMON_SHARE keys are this common, so they can be sent to all tasks. The others are spread by their hashes.
    is_common = F.col("n") > holders.count() / COMMON_SHARE
    common = F.broadcast(repeated.where(is_common))
    found = holders.join(common, KEY).unionByName(
        holders.join(F.broadcast(repeated.where(is_common).select(*KEY)), KEY, "left_anti").join(repeated.where(~is_common), KEY)
    )
    stays = F.when(F.col("last_id").isNotNull(), F.col("doc.id").eqNullSafe(F.col("last_id"))).otherwise(F.col("doc.print") == F.col("last_print"))
    dropped = found.where(~stays).select("doc", F.inline("words")).groupBy("doc", "word").agg(F.bit_or("bits").alias("bits"))
    return dropped.groupBy("doc").agg(
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"), F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits"))).alias("keep")
    )


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps, joined by newlines. Without a bitmap all stay."""
    places = lambda word: F.transform(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda bit: F.struct(
        (word["word"] * WORD_BITS + bit).alias("at"), F.call_function("shiftright", word["bits"], bit).bitwiseAND(F.lit(1).cast("long")).alias("stays")))
    gone = F.transform(F.filter(F.flatten(F.transform(keep, places)), lambda place: place["stays"] == 0), lambda place: place["at"])
    lines = lines_of(text)
    # The array of one struct holds the lines and places, so that they are worked out once and not for every line.
    held = F.array(F.struct(lines.alias("lines"), F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone).alias("stay")))
    kept = F.transform(held, lambda h: F.array_join(F.transform(h["stay"], lambda at: F.get(h["lines"], at)), "\n"))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.get(kept, F.lit(0)))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, keep: str, n_dropped: str) -> DataFrame:
    """docs with each row's bitmap in a column `keep` (null if all lines stay) and the number of lines it drops."""
    key = free_name(docs, "doc")
    found = bitmaps.select(F.col("doc").alias(key), F.col("keep").alias(keep), F.col("n_dropped").alias(n_dropped))
    return docs.withColumn(key, row_key()).join(found, key, "left").drop(key).fillna(0, [n_dropped])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """docs with their texts rid of the lines that keep_bitmaps drops. A null text stays null."""
    keep, n_dropped = free_name(docs, "keep"), free_name(docs, "n_dropped")
    marked = with_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs), keep, n_dropped)
    return marked.withColumn("text", F.when(F.col("text").isNotNull(), kept_text(F.col("text"), F.col(keep)))).select(*docs.columns)
