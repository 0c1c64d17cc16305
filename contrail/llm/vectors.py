"""Integer vectors and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST, MOST = -(1 << 63), (1 << 63) - 1


def integer_vectors(rows: DataFrame, scale: int = 1024, *others: str) -> DataFrame:
    """(vec_id, *others, v): floor(scale * component) of every embedding.

    Rows with a null vec_id, a null embedding, or a component that is null or not finite are left out. A component beyond
    the 64-bit range counts as the largest or smallest 64-bit number.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    v = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)).select("vec_id", *others, v.alias("v"))


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), size)


def exact(size: int, *sides: np.ndarray) -> list[np.ndarray]:
    """The matrices as doubles if their products and sums are exact so, else as Python integers."""
    most = [max(int(s.max(initial=0)), -int(s.min(initial=0))) for s in sides]
    return [s.astype(np.float64 if most[0] * most[1] * max(1, size) < 1 << 53 else object) for s in sides]


def clamped(scores: np.ndarray) -> np.ndarray:
    """Scores with those beyond the 64-bit range set to its largest or smallest number."""
    return np.minimum(np.maximum(scores, LEAST), MOST) if scores.dtype == object else scores
