"""Language identification in two steps: the language family, then the language within it.

Closely related languages share most of their letter sequences. So one set of linear
support vector machines tells the families apart, and within a family each
pair of languages has a machine of its own that only learns their differences. All
machines see the relative frequencies of hashed letter three-grams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.frames import free_name
from contrail.llm.grams import BUCKETS, gram_counts, mean_weights, texts_of

# Families of common languages by ISO 639-1 code. A code that isn't listed forms its own family.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "malayic": ("id", "ms"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Families with their languages, and one weight column per machine."""

    families: tuple[tuple[str, ...], ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray  # BUCKETS x (families + pairs)


def prepared(text: Column) -> Column:
    """The text as its machines see it: lower case, a space at either end, as UTF-8 bytes."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")).cast("binary")


def linear_svm(x: np.ndarray, positive: np.ndarray, epochs: int = 30, regularisation: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine (hinge loss), by averaged stochastic subgradient steps.

    Either class has the same total weight in the loss, however many rows it has.
    """
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())) * len(y)
    rng, w, mean, step = np.random.default_rng(0), np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            step += 1
            rate = 1 / (regularisation * (step + 1000))
            missed = y[i] * (x[i] @ w) < 1
            w *= 1 - rate * regularisation
            if missed:
                w += rate * share[i] * y[i] * x[i]
        mean += w
    return mean / epochs


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit on about per_language random rows of each language; labelled has text and lang.

    Rows with a null text or lang, or a text without letters, teach nothing. The sample bounds what
    reaches the driver: one row of BUCKETS counts per sampled text.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    rows = {r["lang"]: r["n"] for r in labelled.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count("text").alias("n")).collect()}
    languages = sorted(k for k, n in rows.items() if n)
    if not languages:
        return LanguageModel((), (), np.zeros((BUCKETS, 0)))
    chance = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, per_language / rows[k]))])
    sample = known.where(F.rand(7) < chance[F.col("lang")]).select("lang", prepared(F.col("text")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = texts_of(batch.column("text"))
            counts = [gram_counts(data[a:b]).astype(np.float32).tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(counts, type=pa.binary())], ["lang", "counts"])

    found = sample.mapInArrow(run, "lang string, counts binary").toArrow()
    if not found.num_rows:  # no labelled text has a letter
        return LanguageModel((), (), np.zeros((BUCKETS, 0)))
    langs = np.array(found.column("lang").to_pylist(), dtype=object)
    x = np.stack([np.frombuffer(c, dtype=np.float32) for c in found.column("counts").to_pylist()]).astype(np.float64)
    x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
    scale = 1 / np.sqrt((x ** 2).sum(axis=1).mean())
    languages = [k for k in languages if (langs == k).any()]
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    families: dict[str, tuple[str, ...]] = {}
    for code in languages:
        name = family_of.get(code, code)
        families[name] = (*families.get(name, ()), code)
    members = tuple(families.values())
    pairs = tuple(p for codes in members for p in combinations(codes, 2))
    machines = [linear_svm(x * scale, np.isin(langs, codes)) for codes in members] if len(members) > 1 else [np.ones(BUCKETS)]
    for one, other in pairs:
        both = np.isin(langs, (one, other))
        machines.append(linear_svm(x[both] * scale, langs[both] == one))
    return LanguageModel(members, pairs, (np.stack(machines, axis=1) * scale).astype(np.float32))


def _decide(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(language, score) from each text's margins."""
    certainty = 1 / (1 + np.exp(-2 * np.clip(margins, -20, 20)))
    of_family, of_pair = certainty[:, :len(model.families)], certainty[:, len(model.families):]
    family = margins[:, :len(model.families)].argmax(axis=1)
    lang, score = np.empty(len(margins), dtype=object), of_family.max(axis=1)
    for number, codes in enumerate(model.families):
        here = np.flatnonzero(family == number)
        votes, support = np.zeros((len(here), len(codes))), np.ones((len(here), len(codes)))
        for k, (one, other) in enumerate(model.pairs):
            if one in codes:
                for code, sure in ((one, of_pair[here, k]), (other, 1 - of_pair[here, k])):
                    votes[:, codes.index(code)] += (sure >= 0.5) + sure / (2 * len(codes))
                    support[:, codes.index(code)] = np.minimum(support[:, codes.index(code)], sure)
        best = votes.argmax(axis=1)
        lang[here] = np.array(codes, dtype=object)[best]
        score[here] *= support[np.arange(len(here)), best]
    return lang, score


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score (0 to 1) for a whole text.

    A text that is null or has no letter is 'und' with score 0, and so is every text when the model knows no language.
    """

    @F.arrow_udf("lang_pred string, score double")
    def run(texts: pa.Array) -> pa.Array:
        lang, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        known = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        if len(known):
            lang[known], score[known] = _decide(model, mean_weights(texts.drop_null(), model.weights))
        return pa.StructArray.from_arrays([pa.array(lang, type=pa.string()), pa.array(score)], names=["lang_pred", "score"])

    # Texts to tell nothing from stay out of Python. Spark copies a deterministic function into each filter on its
    # result, which would then judge all texts again in a second Python process per task.
    return run.asNondeterministic()(F.when(F.lit(bool(model.families)) & text.rlike(r"\p{L}"), prepared(text)))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns `keep` of docs, with lang_pred and score as in language_of."""
    found = free_name(docs, "language")
    kept = [F.col(f"`{c}`") for c in keep]
    return docs.select(*kept, language_of(F.col("text"), model).alias(found)).select(*kept, f"{found}.lang_pred", f"{found}.score")
