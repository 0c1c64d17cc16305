"""From raw documents to packed training sequences, one stored stage after the other.

Each stage is a function of (spark, docs, tables_dir). run() writes what a stage returns as
Parquet below the session's shared folder and reads it back as the next one's docs, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontamination, language, packing, pseudonyms, simhash
from contrail.llm.frames import free_name, stored
from contrail.llm.jobs import KEY_SETTING, tokenizer_path
from contrail.sources.parquet import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognisable language. Those without any text to tell it from go; a missing lang is filled in."""
    found = free_name(docs, "found")
    marked = docs.withColumn(found, language.language_of(F.col("text"), language.train(docs))["lang_pred"])
    return marked.where(F.col(found) != language.UNDETERMINED).withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(docs, spark.conf.get(KEY_SETTING, None), counted=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their tokens and their places in training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("replace personal data", replace_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage, starting from the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
