"""One job per corpus operator: each reads its table below tables_dir and returns the operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    archives, decontamination, fill_middle, html_text, language, line_dedup, packing, pseudonyms, quality, simhash, top_scores, url_filter,
)
from contrail.llm.vectors import integer_vectors
from contrail.session import join_path, new_work_dir
from contrail.sources.parquet import read_table

# Which URLs the crawl may keep: whole domains, or single language sections of them.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# The secret behind pseudonyms. Set this session setting for pseudonyms that agree between runs; without it every run draws its own.
KEY_SETTING = "contrail.pseudonym.key"


def _part_of(column: str, parts: int) -> Column:
    """A stable number from 0 to parts - 1 for an id, to hold documents out of training."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return join_path(os.environ["TOKENIZER_DIR"], name)


def page_archive(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages as WARC records in `folder` (default: a new one below the shared folder) and read them back."""
    folder = folder or new_work_dir(spark, "archive")
    archives.archive_pages(read_table(spark, tables_dir, "pages"), folder)
    return archives.archived_pages(spark, folder)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_scores.top_scores(vectors, vectors.where(F.col("vec_id") % 100 == 0).select("vec_id"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by URL_RULES."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules).drop("url")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _part_of("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return packing.packing_plan(packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of them is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _part_of("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = quality.train(docs, labels)
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and the number of values replaced."""
    key = spark.conf.get(KEY_SETTING, None)
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def filled_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of that text and of the document rebuilt from it."""
    docs = read_table(spark, tables_dir, "documents")
    made = docs.select("doc_id", fill_middle.fill_middle(F.col("doc_id"), F.col("text")).alias("made"))
    restored = fill_middle.restore(F.col("made.output"), F.col("made.form"))
    return made.select(
        "doc_id", F.col("made.n_units").alias("n"), "made.form", "made.prefix_chars", "made.middle_chars", "made.output_sha256",
        restored["sha256"].alias("restored_sha256"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, those dropped because many documents repeat them, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = line_dedup.with_bitmaps(docs, line_dedup.keep_bitmaps(docs), "keep", "n_dropped")
    return marked.select(
        "doc_id", F.size(line_dedup.lines_of(F.col("text"))).cast("long").alias("n_lines"), "n_dropped",
        F.sha2(line_dedup.kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"),
    )
