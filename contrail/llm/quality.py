"""Document quality by Bradley-Terry ranking.

Labelled documents are compared in pairs, a good one against a bad one. The model
gives every document a score such that the chance of a document being preferred
is the logistic function of the score difference; its weights minimise the
logistic loss on the pairs' feature differences. The cut between good and bad is
the score quantile at the share of bad documents, over all labelled ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What the score looks at, in the order of `describe`.
FEATURES = (
    "words (log)", "letters per word", "upper-case share", "digit share", "sentence mark share", "other mark share",
    "beyond-ASCII share", "distinct word share (whole)", "distinct word share (windows)", "same word twice in a row",
    "repeated line share", "most frequent word share", "words per line (log)", "marks per word, at most 1", "repeated word pair share",
)
WINDOW = 50


def describe(text: bytes) -> tuple[float, ...]:
    """The features of one UTF-8 text, from all of it."""
    size = max(1, len(text))
    words = text.split()
    n = max(1, len(words))
    lines = text.split(b"\n")
    marks = len(text.translate(None, _NOT_MARKS))
    sentence = text.count(b".") + text.count(b",")
    counts = Counter(words)
    windows = [len(set(words[i:i + WINDOW])) / len(words[i:i + WINDOW]) for i in range(0, len(words), WINDOW)]
    return (
        np.log1p(len(words)), size / n, len(text.translate(None, _NOT_UPPER)) / size, len(text.translate(None, _NOT_DIGITS)) / size,
        sentence / n, (marks - sentence) / n, len(text.translate(None, _ASCII)) / size, len(counts) / n,
        sum(windows) / max(1, len(windows)), sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
        max(counts.values(), default=0) / n, np.log1p(n / len(lines)), (marks > 0) * min(1.0, marks / n),
        1 - len(set(zip(words, words[1:]))) / max(1, len(words) - 1) if len(words) > 1 else 0.0,
    )


_ASCII = bytes(range(128))
_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)
_NOT_MARKS = bytes(b for b in range(256) if b < 33 or b >= 127 or chr(b).isalnum())


@dataclass(frozen=True)
class QualityModel:
    """Standardised features times weights, less the cut, is the score on the logistic scale."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -8, 8) @ self.weights


def _bradley_terry(differences: np.ndarray, regularisation: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights that minimise the mean logistic loss of preferred-minus-other differences, by Newton's method."""
    w = np.zeros(differences.shape[1])
    for _ in range(rounds):
        doubt = 1 / (1 + np.exp(np.clip(differences @ w, -30, 30)))
        slope = regularisation * w - doubt @ differences / len(differences)
        bend = (differences * (doubt * (1 - doubt))[:, None]).T @ differences / len(differences)
        move = np.linalg.solve(bend + regularisation * np.eye(len(w)), slope)
        w = w - move
        if np.abs(move).max() < 1e-8:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000, pairs: int = 40_000) -> QualityModel:
    """Fit on the documents (doc_id, text) of about `sample` random rows of labels (doc_id, quality: 1 good, 0 bad).

    The sample is broadcast, so texts are not shuffled. It only bounds the fit: the cut comes from every labelled document.
    Rows without a label teach nothing; a null text counts as empty. With one class only, or none, all documents score alike.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    size = known.count()
    few = known.where(F.rand(11) < (sample / size if size > sample else 1.0))
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).join(F.broadcast(few), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([describe(t) for t in batch.column("text").to_pylist()], type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), features], ["quality", "features"])

    found = rows.select("quality", "text").mapInArrow(run, "quality int, features array<double>").toArrow()
    good = found.column("quality").to_numpy() == 1
    width = len(FEATURES)
    if good.all() or not good.any():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0 if good.any() or not len(good) else 1.0)
    x = np.array(found.column("features").to_pylist())
    model = QualityModel(x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9), np.zeros(width), 0.0)
    z = np.clip((x - model.mean) / model.spread, -8, 8)
    rng = np.random.default_rng(0)
    preferred, other = (z[rng.choice(np.flatnonzero(side), pairs)] for side in (good, ~good))
    model = replace(model, weights=_bradley_terry(preferred - other))
    return replace(model, cut=_quantile_cut(docs, known, model))


def _quantile_cut(docs: DataFrame, known: DataFrame, model: QualityModel) -> float:
    """The score below which there are as many labelled documents as bad ones, halfway to the next score.

    Texts are scored where they are read; only ids and scores meet the labels.
    """
    rows, bad = docs.select("doc_id").join(known, "doc_id").agg(F.count("*"), F.count_if(F.col("quality") == 0)).first()
    around = [max(0.0, bad - 0.5) / rows, min(rows, bad + 0.5) / rows]
    below, above = _margins(docs, model).join(known, "doc_id").agg(F.percentile_approx("margin", around, 100_000)).first()[0]
    return (below + above) / 2


def _margins(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, margin) for every document: its score on the logistic scale, before the cut."""
    columns = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([describe(t.as_py()) for t in batch.column("text")]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(features))], ["doc_id", "margin"])

    return columns.mapInArrow(run, f"doc_id {kind}, margin double")


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted) for every document: score 0 to 1, predicted 1 from 0.5 on; a null text counts as empty."""
    sure = 1 / (1 + F.exp(F.lit(model.cut) - F.col("margin")))
    return _margins(docs, model).select("doc_id", sure.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
