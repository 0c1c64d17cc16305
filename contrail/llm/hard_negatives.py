"""Hard negatives for training embeddings, found with an inverted multi-index.

The vectors are dealt to blocks. In a block, each half of the vectors has a codebook of its own, and a pair of codewords is
a cell. A query's score with a vector in a cell is at most the sum of two half scores, each that of the codeword plus
the query's length times the codeword's radius. A heap walks over the sums of two sorted lists and so visits the cells
from the largest bound down. It stops once a bound certifies that no later cell can change the window that is looked for.

Blocks and groups of anchors meet in tasks of bounded size, and Spark merges the few rows that each block finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.frames import stored
from contrail.llm.vectors import LEAST, clamped, exact, matrix

ROWS_PER_BLOCK, ANCHORS_PER_GROUP = 8192, 2048
# Rows per cell on average, and the rows of a block from which its codebooks are learned.
ROWS_PER_CELL, SAMPLE, TURNS = 64, 2048, 6
# Rows scored before the next bound is looked at.
BATCH = 1024
MEET = ("size", "block", "group")


def codebook(half: np.ndarray, words: int) -> np.ndarray:
    """The codeword of each row: k-means with evenly spaced rows as first centres, learned from at most SAMPLE rows."""
    sample = half[:: -(-len(half) // SAMPLE)]
    centres = sample[:: -(-len(sample) // words)].copy()
    near = lambda rows: np.argmax(rows @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1)
    for _ in range(TURNS):
        code = near(sample)
        for i in np.unique(code):
            centres[i] = sample[code == i].mean(axis=0)
    return near(half)


def build_index(rows: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """rows (vec_id, label, v) with their size, block and cell: the codewords of both halves."""
    blocks = -(-max(1, rows.count()) // rows_per_block)
    dealt = rows.select("vec_id", "label", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def build(block: pa.Table) -> pa.Table:
        size = block.column("size")[0].as_py()
        v = matrix(block.column("v"), size).astype(np.float64)
        words = max(1, round((len(v) / ROWS_PER_CELL) ** 0.5))
        first, second = codebook(v[:, : size // 2], words), codebook(v[:, size // 2:], words)
        return block.append_column("first", pa.array(first, pa.int64())).append_column("second", pa.array(second, pa.int64()))

    kind = rows.schema["label"].dataType.simpleString()
    return dealt.groupBy("size", "block").applyInArrow(build, f"vec_id long, label {kind}, v array<long>, size int, block int, first long, second long")


class Cells:
    """One block of the index, its rows in the order of their cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, codes: tuple[np.ndarray, np.ndarray]):
        order = np.lexsort((codes[1], codes[0]))
        self.ids, self.labels, self.v = ids[order], labels[order], v[order]
        self.half = v.shape[1] // 2
        size = int(codes[1].max()) + 1
        cell = codes[0][order] * size + codes[1][order]
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        self.at = {divmod(int(c), size): (int(a), int(b)) for c, a, b in zip(cell[starts], starts, np.r_[starts[1:], len(cell)])}
        self.books = []
        for code, part in zip(codes, (v[:, : self.half], v[:, self.half:])):
            part = part.astype(np.float64)
            rows = [part[code == i] for i in range(int(code.max()) + 1)]
            centres = np.stack([r.mean(axis=0) if len(r) else np.zeros(part.shape[1]) for r in rows])
            radii = np.array([np.sqrt(((r - c) ** 2).sum(axis=1).max()) if len(r) else -np.inf for r, c in zip(rows, centres)])
            self.books.append((centres, radii))

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, first row, end) of every cell, from the largest bound down; no score in the cell is above the bound."""
        sides = []
        for (centres, radii), part in zip(self.books, (query[: self.half], query[self.half:])):
            length = np.sqrt((part * part).sum())
            # The small share added covers the rounding of doubles.
            reach = centres @ part + length * radii + 1e-9 * length * (np.sqrt((centres * centres).sum(axis=1)) + np.maximum(radii, 0)) + 1e-9
            sides.append(sorted(((float(b), i) for i, b in enumerate(reach) if b > -np.inf), reverse=True))
        one, two = sides
        heap = [(-one[0][0] - two[0][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (-one[i][0] - two[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1][0] - two[0][0], i + 1, 0))
            rows = self.at.get((one[i][1], two[j][1]))
            if rows:
                yield max(-bound, LEAST), *rows

    def search(self, query: np.ndarray, wanted: np.ndarray, k: int, windows: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        """For each window (lowest, highest), its k best (score, vec_id) among the wanted rows; ties go to the smaller vec_id."""
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        open_windows, held, count = list(range(len(windows))), [], 0
        as_double = query.astype(np.float64)

        def look() -> None:
            rows = np.concatenate([np.arange(a, b) for a, b in held])
            rows = rows[wanted[rows]]
            scores, ids = clamped(self.v[rows] @ query), self.ids[rows]
            for w in open_windows:
                inside = np.flatnonzero((scores >= windows[w][0]) & (scores <= windows[w][1]))
                if len(inside) > k:
                    inside = inside[scores[inside] >= np.sort(scores[inside])[-k]]
                best[w] = sorted(best[w] + [(int(scores[i]), int(ids[i])) for i in inside], key=lambda f: (-f[0], f[1]))[:k]

        for bound, start, end in self.visit(as_double):
            if count >= BATCH:
                look()
                held, count = [], 0
            if not count:
                open_windows = [w for w in open_windows if bound >= (best[w][-1][0] if len(best[w]) == k else windows[w][0])]
                if not open_windows:
                    return best
            held.append((start, end))
            count += end - start
        if held:
            look()
        return best


def _meet(index: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, vec_id, score): the k best rows of each block in each of an anchor's windows.

    anchors is (anchor_id, label, v, windows), windows an array of (id, lowest, highest).
    """
    groups = -(-max(1, anchors.count()) // ANCHORS_PER_GROUP)
    blocks = index.agg(F.max("block")).first()[0] or 0
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n))).alias(name)
    rows = index.select("*", every(groups - 1, "group"))
    asked = anchors.select(
        "anchor_id", "label", "v", "windows", F.size("v").alias("size"), F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int").alias("group"), every(blocks, "block")
    )
    names = ("anchor_id", "window", "vec_id", "score")

    def run(block: pa.Table, group: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and group.num_rows:
            size = block.column("size")[0].as_py()
            v, queries = exact(size, matrix(block.column("v"), size), matrix(group.column("v"), size))
            known = pa.concat_arrays([*block.column("label").chunks, *group.column("label").chunks]).dictionary_encode().indices.to_numpy()
            cells = Cells(block.column("vec_id").to_numpy(), known[: len(v)], v, tuple(block.column(c).to_numpy() for c in ("first", "second")))
            for anchor, label, query, windows in zip(group.column("anchor_id").to_pylist(), known[len(v):], queries, group.column("windows").to_pylist()):
                wanted = (cells.labels == label) & (cells.ids != anchor) if same_label else cells.labels != label
                best = cells.search(query, wanted, k, [(w["lowest"], w["highest"]) for w in windows])
                found += [(anchor, w["id"], vec_id, score) for w, some in zip(windows, best) for score, vec_id in some]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 4)], names=list(names))

    return rows.groupBy(*MEET).cogroup(asked.groupBy(*MEET)).applyInArrow(run, ", ".join(f"{n} long" for n in names))


def _first(found: DataFrame, k: int, *per: str) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchor_ids: DataFrame, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training with hard negatives.

    rows is (vec_id, label, v) with integer components; anchor_ids has one column of vec_ids. An anchor's positives are the
    rows of its label with the highest inner products. Each positive gets the `negatives` best rows of other labels
    whose scores are from `lowest` to `highest` percent of its own: near enough to teach something, and far enough not to be
    unlabelled positives. Equal scores go to the smaller vec_id. An anchor or positive with fewer such
    rows gets them all; one without any gives no row. Rows with a null are left out, of rows that repeat a vec_id one counts, vectors of
    different length don't meet, and scores beyond 64 bits count as the largest or smallest 64-bit number.
    """
    index = stored(build_index(rows.dropna(subset=["vec_id", "label", "v"]).dropDuplicates(["vec_id"]), rows_per_block), "vector-index")
    wanted = anchor_ids.select(F.col(anchor_ids.columns[0]).alias("vec_id")).distinct()
    window = lambda name, low, high: F.struct(name.alias("id"), low.alias("lowest"), high.alias("highest"))
    limits = [F.lit(n).cast("long") for n in (0, -(1 << 63), (1 << 63) - 1)]
    anchors = stored(index.join(wanted, "vec_id", "left_semi").select(F.col("vec_id").alias("anchor_id"), "label", "v"), "anchors")
    near = _first(_meet(index, anchors.withColumn("windows", F.array(window(*limits))), positives, True), positives, "anchor_id")
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # lowest * positive <= 100 * negative <= highest * positive, in whole numbers that can't overflow.
    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent / 100
    between = near.groupBy("anchor_id").agg(F.collect_list(window(F.col("positive_id"), F.ceil(share(lowest)).cast("long"), F.floor(share(highest)).cast("long"))).alias("windows"))
    found = _meet(index, anchors.join(between, "anchor_id"), negatives, False).withColumnRenamed("window", "positive_id")
    return _first(found, negatives, "anchor_id", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
