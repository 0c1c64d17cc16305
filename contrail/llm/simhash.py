"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

Two documents are linked when their 64-bit fingerprints differ in at most
max_bits bits; groups are the connected parts of these links.

Candidate search splits the fingerprint into max_bits + 1 segments on a ring.
If two fingerprints differ in at most max_bits bits, then from some segment on
every chain of l consecutive segments holds at most l - 1 differences, its
proportional share. So that first segment is equal, and of the next one
(at most one difference) at least one half is equal: these bits are the
bucket keys. Within a bucket, longer chains are held against their budgets
before the whole fingerprint is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.frames import free_name, row_key, stored
from contrail.operators.graph import connected_components
from contrail.operators.spread import common_keys, join_values

SEED = 42
BITS = 64
# Buckets with more fingerprints are compared in blocks of about this size, each pair of blocks in its own group.
BLOCK = 4096


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: per bit, the majority over the XXH64 hashes of its word shingles.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle has one shingle, the whole sequence; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        grams = [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), dtype="<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    if len(hashes) < 256:
        ones = np.unpackbits(lanes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:  # count each byte value once, then spread the counts over its bits
        counts = np.stack([np.bincount(lanes[:, i], minlength=256) for i in range(8)])
        ones = (counts @ _BYTE_BITS).reshape(-1)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document over its whole text; a null text counts as empty."""
    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return columns.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the max_bits + 1 ring segments."""
    edges = np.linspace(0, BITS, max_bits + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _bucket_masks(max_bits: int) -> list[int]:
    """Bits that two linked fingerprints share in at least one entry: a segment and one half of the next.

    Entries 2i and 2i + 1 belong to chains that start at segment i.
    """
    ring = _segments(max_bits)
    out = []
    for i, (first, width) in enumerate(ring):
        nxt, wide = ring[(i + 1) % len(ring)]
        half = wide // 2
        out += [_mask(first, width) | _mask(nxt, half), _mask(first, width) | _mask(nxt + half, wide - half)]
    return out


def _chain_masks(start: int, max_bits: int) -> list[int]:
    """Bits of the chains of 2, 3, ... segments from `start`; chain l may hold l - 1 differences."""
    ring = _segments(max_bits)
    total, out = _mask(*ring[start]), []
    for step in range(1, len(ring)):
        total |= _mask(*ring[(start + step) % len(ring)])
        out.append(total)
    return out


def _near(one: np.uint64, others: np.ndarray, chains: list[np.uint64]) -> np.ndarray:
    """Positions in `others` whose differences from `one` stay within every chain's budget; the last chain is the whole ring."""
    at = np.arange(len(others))
    differ = others ^ one
    for budget, chain in enumerate(chains, 1):
        keep = np.bitwise_count(differ & chain) <= budget
        at, differ = at[keep], differ[keep]
        if not len(at):
            break
    return at


def _spanning_links(prints: np.ndarray, chains: list[np.uint64]) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links that connect the linked fingerprints of one bucket: a spanning forest, not all pairs."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            at = _near(one, left, chains)
            if len(at):
                reached.extend(left[at])
                yield from ((one, other) for other in left[at])
                left = np.delete(left, at)


def links(prints: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """(src, dst): links that connect every two distinct fingerprints at most max_bits bits apart.

    prints has a column fingerprint of distinct values. The links span the
    connected parts: two fingerprints that are near each other are always
    connected, directly or through others.
    """
    if max_bits < 1:
        return prints.select(F.col("fingerprint").alias("src"), F.col("fingerprint").alias("dst")).limit(0)
    masks = F.array(*[F.lit(_signed(m)).cast("long") for m in _bucket_masks(max_bits)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("slot", "mask")).select(
        "slot", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"), "fingerprint"
    )
    # Large buckets: fingerprints are dealt to blocks, and each pair of blocks becomes a group (a "cell") of its own.
    large = (
        keyed.groupBy("slot", "bucket").agg(F.count("*").alias("n")).where(F.col("n") > block)
        .select("slot", "bucket", F.ceil(F.col("n") / F.lit(block)).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                    lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    )
    dealt = keyed.join(large, ["slot", "bucket"], "left").select("slot", "bucket", F.explode(cells).alias("cell"), "fingerprint")
    chains = [[np.uint64(m) for m in _chain_masks(i, max_bits)] for i in range(max_bits + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            starts = np.flatnonzero(np.r_[True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)])
            held = rows[:, starts[-1]:]  # the last group may go on in the next batch
            yield from _of_groups(rows, starts)
        if held is not None:
            yield from _of_groups(held, np.array([0, held.shape[1]]))

    def _of_groups(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = []
        for i in np.flatnonzero(np.diff(starts) > 1):
            group = rows[:, starts[i]:starts[i + 1]]
            found.extend(_spanning_links(group[3].view(np.uint64), chains[group[0, 0] // 2]))
        if found:
            pairs = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    grouped = dealt.repartition("slot", "bucket", "cell").sortWithinPartitions("slot", "bucket", "cell")
    return grouped.mapInArrow(run, "src long, dst long").distinct()


def _components(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component_id) for every distinct fingerprint of prints (doc_id, fingerprint)."""
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = stored(links(classes, max_bits), "fingerprint-links")
    parts = connected_components(found)
    placed = classes.join(parts, classes["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part")
    )
    firsts = placed.groupBy("part").agg(F.min("first_id").alias("component_id"))
    return placed.join(firsts, "part").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    component_id is the smallest doc_id that links lead to, the document's own
    included. Documents with equal fingerprints are linked, so copies share a
    component, and so do all texts without words (fingerprint 0). Repeated rows give repeated
    results; a null doc_id is never chosen as component_id unless the component has no other. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    components = stored(_components(prints, max_bits), "fingerprint-components")
    # Many documents may be copies of one, so rows of common fingerprints stay in place.
    return join_values(prints, components, "fingerprint", common_keys(prints, "fingerprint")).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """docs with one row of each near-duplicate group: that with the smallest doc_id.

    Rows are told apart by doc_id and text: different texts under one doc_id are documents of their own, and
    so are texts without a doc_id, which only stay if their group has no other. Of equal rows one stays.
    """
    prints = stored(fingerprints(docs.select(row_key().alias("doc_id"), "text"), shingle), "fingerprints")
    key = free_name(docs, "key")
    firsts = _components(prints, max_bits).select(F.col("component_id").alias(key)).distinct()
    # Equal rows are merged before the shuffle, so many of them don't meet in one task.
    return docs.withColumn(key, row_key()).dropDuplicates([key]).join(firsts, key, "left_semi").select(*docs.columns)
