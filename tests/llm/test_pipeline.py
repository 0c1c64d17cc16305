"""The corpus pipeline on a small table set, and the jobs' results on the odd one."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm import jobs
from contrail.llm.frames import stored


def test_stages(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "test")
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert pieces.select("doc_id").distinct().count() == before
    assert pieces.agg(F.sum("length")).first()[0] == pieces.where("start = 0").agg(F.sum("doc_tokens")).first()[0]


def test_stages_keep_columns_of_any_name(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    names = ["score", "lang_pred", "n_replaced", "language", "parts", "found", "key"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({n: F.crc32(F.concat(F.lit(n), "doc_id")) for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "test")
        wrong = " or ".join(f"{n} <> crc32(concat('{n}', doc_id))" for n in names)
        assert docs.count() > 50 and docs.where(wrong).isEmpty(), name


def test_each_text_is_judged_once(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "der Hund und die Katze", "de"), (3, "the dog and the cat", None), (4, "1234", "en"), (5, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_languages(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {(r["doc_id"], r["lang"]) for r in found.collect()} == {(1, "en"), (2, "de"), (3, "en")}


def test_jobs_on_odd_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    for job in (jobs.page_archive, jobs.nearest_vectors, jobs.url_verdicts, jobs.document_languages, jobs.packed_documents, jobs.document_quality,
                jobs.benchmark_leaks, jobs.page_texts, jobs.near_duplicate_groups, jobs.pseudonymised_documents, jobs.filled_middles, jobs.repeated_lines):
        assert job(spark, tables).count() > 0, job.__name__
