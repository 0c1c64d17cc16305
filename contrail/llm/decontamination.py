"""Find and remove benchmark text in training documents.

Benchmark items are cut into windows of consecutive words. A document is scanned in
two steps. First only every few words a short block of words is looked up in a Bloom filter of all blocks
within benchmark windows: any window, wherever it starts, holds one such aligned block, so
documents without a hit are clean. The others look up all their windows the same way, and an
exact join with the benchmark's windows settles which of them really occur.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import bloom
from contrail.llm.frames import free_name, row_key

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Benchmarks of up to this many windows (some 100 bytes each) are broadcast; larger ones are joined by shuffling.
BROADCAST_WINDOWS = 500_000


def _words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    parts = F.split(F.coalesce(text, F.lit("")), SEPARATORS)
    first, last = (F.element_at(parts, i) == "" for i in (1, -1))
    kept = F.size(parts) - first.cast("int") - last.cast("int")
    return F.slice(parts, F.when(first, 2).otherwise(1), F.greatest(kept, F.lit(0)))


def _runs(words: Column, length: Column | int, step: int, take) -> Column:
    """take(position from 1, run) for the runs of `length` words that start at positions 1, 1 + step, ..."""
    length = F.lit(length) if isinstance(length, int) else length
    last = F.size(words) - length + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: take(at, F.slice(words, at, length)))


@dataclass(frozen=True)
class BenchmarkWindows:
    """A benchmark ready for the scan: its windows and the filters over them."""

    windows: DataFrame  # (gram, item_id)
    lengths: tuple[int, ...]
    block: int
    blocks: tuple[Column, int]
    grams: tuple[Column, int]
    small: bool


def prepare(benchmark: DataFrame, window: int = 10) -> BenchmarkWindows:
    """Windows of every item of benchmark (item_id, text); an item with fewer words is one window, one without words has none."""
    items = benchmark.select("item_id", _words(F.translate("text", UPPER, LOWER)).alias("words")).where(F.size("words") > 0)
    sized = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    windows = sized.select(
        "item_id", "length", F.explode(_runs(F.col("words"), F.col("length"), 1, lambda at, run: run)).alias("run")
    ).select("item_id", "length", "run", F.array_join("run", " ").alias("gram")).distinct()
    size = windows.agg(F.count("*").alias("n"), F.collect_set("length").alias("lengths")).first()
    lengths = tuple(sorted(size["lengths"]))
    # A run of 2b - 1 or more words holds b words that start at a multiple of b.
    block = (min(lengths, default=window) + 1) // 2
    shorts = windows.select(F.explode(_runs(F.col("run"), block, 1, lambda at, part: F.xxhash64(part))).alias("key")).distinct()
    n_shorts, n_grams = bloom.blocks_for(64 * len(lengths) + size["n"] * 2), bloom.blocks_for(size["n"])
    return BenchmarkWindows(
        windows.select("gram", "item_id").distinct(), lengths, block,
        (bloom.build(shorts, n_shorts), n_shorts), (bloom.build(windows.select(F.xxhash64("run")), n_grams), n_grams),
        size["n"] <= BROADCAST_WINDOWS,
    )


def _hits(docs: DataFrame, found: BenchmarkWindows) -> DataFrame:
    """(doc_id, print, n_words, at, gram, item_id): occurrences of windows in each document; a clean document has one row without item_id."""
    # Only A-Z are lower-cased, as in the benchmark: other letters, such as a final sigma, may change with their neighbours.
    words = _words(F.translate("text", UPPER, LOWER))
    near = F.exists(
        _runs(F.col("words"), found.block, found.block, lambda at, run: F.xxhash64(run)), lambda key: bloom.may_contain(*found.blocks, key)
    )
    none = F.array().cast("array<struct<at:int,length:int,gram:string>>")

    def likely(n: int) -> Column:
        """Windows of n words that the filter lets through, with their words."""
        keyed = _runs(F.col("words"), n, 1, lambda at, run: F.struct(at.alias("at"), F.xxhash64(run).alias("key")))
        passed = F.filter(keyed, lambda w: bloom.may_contain(*found.grams, w["key"]))
        gram = lambda w: F.array_join(F.slice("words", w["at"], n), " ")
        return F.transform(passed, lambda w: F.struct(w["at"].alias("at"), F.lit(n).alias("length"), gram(w).alias("gram")))

    scanned = docs.select("doc_id", F.xxhash64("text").alias("print"), words.alias("words"))
    scanned = scanned.select("doc_id", "print", "words", F.size("words").alias("n_words"), near.alias("near"))
    candidates = F.when(F.col("near"), F.concat(*map(likely, found.lengths))).otherwise(none) if found.lengths else none
    spots = scanned.select("doc_id", "print", "n_words", F.explode_outer(candidates).alias("w")).select("doc_id", "print", "n_words", "w.at", "w.length", "w.gram")
    return spots.join(F.broadcast(found.windows) if found.small else found.windows, "gram", "left")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for every document of docs (doc_id, text).

    n_hit counts the words inside any occurrence of a benchmark window, items lists the item_ids of these windows as
    sorted text. Items with a null item_id count as hits but aren't listed. A null text has no words. Rows equal in
    doc_id and text give one result. An empty benchmark contaminates nothing.
    """
    hit = F.col("item_id").isNotNull() | F.col("known")
    found = prepare(benchmark, window)
    found = BenchmarkWindows(found.windows.withColumn("known", F.lit(True)), *[getattr(found, f) for f in ("lengths", "block", "blocks", "grams", "small")])
    spans = F.collect_set(F.when(hit, F.struct("at", "length")))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    return (
        _hits(docs, found).groupBy("doc_id", "print")
        .agg(F.max("n_words").alias("n_words"), spans.alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select(
            "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(covered).cast("long").alias("n_hit"),
            F.array_sort("items").alias("items"), (F.size("spans") > 0).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """docs without the rows whose text holds a benchmark window, whatever their doc_id."""
    key = free_name(docs, "key")
    found = contamination(docs.select(row_key().alias("doc_id"), "text"), benchmark, window).where("contaminated")
    return docs.withColumn(key, row_key()).join(found.select(F.col("doc_id").alias(key)), key, "left_anti").select(*docs.columns)
