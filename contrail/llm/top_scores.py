"""Exact top-k search over vectors by the three-phase uniform threshold method.

The components are split into lists: each list scores all candidates by its own part of the
inner product, and a candidate's score is the sum over the lists. No list knows the others, so

1. every list names its k best candidates for a query; their full scores give a cutoff that the k-th best can't be below;
2. the cutoff goes to all lists, and each sends the candidates whose part reaches the cutoff divided by
   the number of lists. Whoever reaches the cutoff does so in at least one list;
3. the full scores of these candidates are worked out, and the k best are exact.

Queries and candidates meet in cells, a block of one with a block of the other, so each task holds a bounded
number of vectors however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.frames import stored
from contrail.llm.vectors import LEAST, clamped, exact, matrix

LISTS = 2
CANDIDATES_PER_CELL, QUERIES_PER_CELL = 4096, 1024
CELL = ("size", "list", "queries", "block")


def _scores(candidates: pa.Table, queries: pa.Table) -> np.ndarray:
    """Queries x candidates: the inner products; a query's own row scores as low as can be."""
    size = len(queries.column("v")[0].as_py())
    v, q = exact(size, matrix(candidates.column("v"), size), matrix(queries.column("v"), size))
    scores = q @ v.T if size else np.zeros((len(q), len(v)))
    scores[queries.column("query_id").to_numpy()[:, None] == candidates.column("vec_id").to_numpy()[None, :]] = -np.inf
    return scores


def _meet(candidates: DataFrame, queries: DataFrame, task: Callable[[pa.Table, pa.Table], dict], schema: str) -> DataFrame:
    """task(candidates, queries) for every cell that holds both; it returns columns by name."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = task(left, right) if left.num_rows and right.num_rows else {n: [] for n in names}
        return pa.table([pa.array(found[n], type=pa.list_(pa.int64()) if n == "query_ids" else pa.int64()) for n in names], names=names)

    return candidates.groupBy(*CELL).cogroup(queries.groupBy(*CELL)).applyInArrow(run, schema)


def _parts(side: DataFrame) -> DataFrame:
    """One row per list with its part of the vector."""
    first = lambda i: F.floor(F.col("size") * i / LISTS).cast("int")
    lists = F.explode(F.sequence(F.lit(0), F.lit(LISTS - 1))).alias("list")
    return side.drop("list").select("*", lists).withColumn("v", F.slice("v", first(F.col("list")) + 1, first(F.col("list") + 1) - first(F.col("list"))))


def _best(scored: DataFrame, k: int, *within: str) -> DataFrame:
    """The k best rows of each query, with their rank; equal scores go to the smaller vec_id."""
    order = Window.partitionBy("query_id", *within).orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_scores(vectors: DataFrame, query_ids: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the largest inner product for each query.

    vectors is (vec_id, v) with integer components. query_ids has one column, the vec_ids to search for; all other
    rows are candidates. A query with fewer candidates gets them all. Equal scores go to the smaller vec_id. Vectors of different length
    don't meet. Of rows that repeat a vec_id one counts. Scores beyond 64 bits count as the largest or smallest 64-bit number.
    """
    vectors = stored(vectors.dropDuplicates(["vec_id"]), "vectors")
    wanted = query_ids.select(F.col(query_ids.columns[0]).alias("vec_id")).distinct()
    # Of equal vectors only the k + 1 with the smallest ids can ever be among a query's k best.
    same = Window.partitionBy("v").orderBy("vec_id")
    useful = vectors.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth")
    blocks = -(-max(1, vectors.count()) // CANDIDATES_PER_CELL)
    groups = -(-max(1, wanted.count()) // QUERIES_PER_CELL)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda column, n: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(n)).cast("int")
    candidates = stored(useful.select("vec_id", "v", F.size("v").alias("size"), deal("vec_id", blocks).alias("block")), "candidates")
    everywhere = candidates.select("*", every(groups).alias("queries"), F.lit(0).alias("list"))
    queries = stored(vectors.join(wanted, "vec_id").select(F.col("vec_id").alias("query_id"), "v", F.size("v").alias("size"), deal("vec_id", groups).alias("queries")), "queries")
    queries = queries.select("*", every(blocks).alias("block"), F.lit(0).alias("list"))

    def leaders(left: pa.Table, right: pa.Table) -> dict:
        """The k best of one list in one cell."""
        scores = _scores(left, right)
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k] if scores.dtype == object else np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
        q, c = np.repeat(np.arange(len(scores)), top.shape[1]), top.reshape(-1)
        own = scores[q, c] == -np.inf
        return _pairs(left, right, q[~own], c[~own], scores)

    def _pairs(left: pa.Table, right: pa.Table, q: np.ndarray, c: np.ndarray, scores: np.ndarray) -> dict:
        return {"query_id": right.column("query_id").to_numpy()[q], "vec_id": left.column("vec_id").to_numpy()[c],
                "list": np.full(len(q), left.column("list")[0].as_py()), "score": [int(s) for s in clamped(scores[q, c])]}

    named = _best(_meet(_parts(everywhere), _parts(queries), leaders, "query_id long, vec_id long, list long, score long"), k, "list")
    # A vector may be asked for by any number of queries: they are listed by group, so no list outgrows a cell.
    asked = named.groupBy("vec_id", deal("query_id", groups).alias("queries")).agg(F.collect_set("query_id").alias("query_ids"))

    def resolve(left: pa.Table, right: pa.Table) -> dict:
        """The k best of the pairs asked for in one cell, by their full scores."""
        size = len(right.column("v")[0].as_py())
        v, q = exact(size, matrix(left.column("v"), size), matrix(right.column("v"), size))
        at = {query: i for i, query in enumerate(right.column("query_id").to_pylist())}
        pairs = [(at[query], i) for i, some in enumerate(left.column("query_ids").to_pylist()) for query in some if query in at]
        qs, cs = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        ids = left.column("vec_id").to_numpy()[cs]
        parts = [clamped((q[qs[a:a + (1 << 16)]] * v[cs[a:a + (1 << 16)]]).sum(axis=1)) for a in range(0, len(qs), 1 << 16)]
        scores = np.concatenate(parts) if parts else np.zeros(0)
        order = np.lexsort((ids, -scores, qs))
        first = np.searchsorted(qs[order], qs[order], side="left")
        best = order[np.arange(len(order)) - first < k]
        return {"query_id": right.column("query_id").to_numpy()[qs[best]], "vec_id": ids[best], "score": [int(s) for s in scores[best]]}

    def full_scores(asked: DataFrame) -> DataFrame:
        return _meet(candidates.join(asked, "vec_id").withColumn("list", F.lit(0)), queries, resolve, "query_id long, vec_id long, score long")

    cutoffs = _best(full_scores(asked), k).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))

    def reaching(left: pa.Table, right: pa.Table) -> dict:
        """Per candidate, the queries for which its part reaches its share of the cutoff."""
        cutoff = right.column("cutoff").to_numpy(zero_copy_only=False).astype(np.float64)
        cutoff[cutoff <= LEAST] = np.nan  # without a cutoff, or one below the 64-bit range, all are sent
        scores = _scores(left, right).astype(np.float64)
        # A relative margin covers the rounding of large integers.
        share = cutoff / LISTS - np.abs(cutoff) * 1e-12
        sent = (scores > -np.inf) & ~(scores < share[:, None])
        ids, some = right.column("query_id").to_numpy(), np.flatnonzero(sent.any(axis=0))
        group = np.full(len(some), left.column("queries")[0].as_py())
        return {"vec_id": left.column("vec_id").to_numpy()[some], "queries": group, "query_ids": [ids[sent[:, c]] for c in some]}

    sent = _meet(_parts(everywhere), _parts(queries.join(cutoffs, "query_id", "left")), reaching, "vec_id long, queries long, query_ids array<long>")
    remaining = sent.groupBy("vec_id", F.col("queries").cast("int").alias("queries")).agg(F.array_distinct(F.flatten(F.collect_list("query_ids"))).alias("query_ids"))
    return _best(full_scores(remaining), k).select("query_id", "rank", "vec_id", "score")
