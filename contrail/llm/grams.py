"""Hashed byte three-grams of texts, counted straight from Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BUCKETS = 4096
# Bytes looked at in one go; memory doesn't grow with the texts.
CHUNK = 1 << 20


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each position on."""
    a, b, c = (data[i:len(data) - 2 + i].astype(np.uint32) for i in range(3))
    return ((a << 16 | b << 8 | c) * np.uint32(2654435761)) >> np.uint32(20)


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Bytes of lower-case ASCII letters and of all characters beyond ASCII."""
    return ((data >= 97) & (data <= 122)) | (data >= 128)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a binary column without nulls."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if pa.types.is_large_binary(column.type) else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)


def gram_counts(text: np.ndarray) -> np.ndarray:
    """How often each bucket occurs in one text; three-grams count when a letter is in their middle."""
    total = np.zeros(BUCKETS)
    for at in range(0, max(0, len(text) - 2), CHUNK):
        part = text[at:at + CHUNK + 2]
        total += np.bincount(_buckets(part)[_is_letter(part[1:-1])], minlength=BUCKETS)
    return total


def mean_weights(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each text, the mean of weights (BUCKETS x models) over its three-grams; 0 where it has none."""
    offsets, data = texts_of(column)
    sums = np.zeros((len(column), weights.shape[1]))
    seen = np.zeros(len(column))
    for at in range(int(offsets[0]), int(offsets[-1]) - 2, CHUNK):
        part = data[at:min(at + CHUNK + 2, int(offsets[-1]))]
        buckets, counts = _buckets(part), _is_letter(part[1:-1])
        first = int(np.searchsorted(offsets, at, side="right")) - 1
        ends = offsets[first + 1:int(np.searchsorted(offsets, at + len(buckets), side="left")) + 1] - at
        for back in (1, 2):  # three-grams that would reach into the next text
            over = ends - back
            counts[over[(over >= 0) & (over < len(buckets))]] = False
        starts = np.r_[0, ends[ends < len(buckets)]]
        docs = np.searchsorted(offsets, starts + at, side="right") - 1
        starts, keep = np.unique(starts, return_index=True)
        docs = docs[keep]
        seen[docs] += np.add.reduceat(counts.astype(np.int64), starts)
        for model in range(weights.shape[1]):
            values = weights[buckets, model]
            values[~counts] = 0
            sums[docs, model] += np.add.reduceat(values, starts)
    return sums / np.maximum(seen, 1)[:, None]
