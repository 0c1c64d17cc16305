"""Streaming jobs over files arriving in two steps, with a restart, against the batch queries."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import raw_lines, revisions, routes
from contrail.plans.text_reports import ON_TIME_TEXT_REPORTS_SQL
from contrail.sources.lines import read_text_files, read_text_lines
from contrail.sources.parquet import read_table
from contrail.streaming import feeds
from contrail.streaming.keyed_table import KeyedTable, add_by_key, replace_by_key
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def _two_arrivals(df, landing, run):
    """Land a table as two files (first and second half by flight id), running the job after each."""
    first = df.where(F.col("id") % 2 == 0)
    second = df.where(F.col("id") % 2 == 1)
    first.coalesce(1).write.parquet(landing + "/arrival_0")
    run()
    second.coalesce(1).write.parquet(landing + "/arrival_1")
    run()
    run()


def _stored_order_arrivals(df, landing, run, arrivals=4):
    """Land a table in its stored order, one file per arrival, and restart the job after each."""
    rows = df.collect()
    size = -(-len(rows) // arrivals)
    for k in range(arrivals):
        part = df.sparkSession.createDataFrame(rows[k * size:(k + 1) * size], df.schema)
        part.coalesce(1).write.parquet(f"{landing}/arrival_{k}")
        run()
    run()


def _write_line_files(lines, root, line_end="\n"):
    """Write each file's lines, in order, to <root>/<file_name>; yields after each file."""
    root = root.split(":", 1)[1] if root.startswith("file:") else root
    files = {}
    for r in lines.orderBy("file_name", "line_number").collect():
        files.setdefault(r.file_name, []).append(r.line)
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(t + line_end for t in text))
        yield name


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_route_scorecard_stream(spark, scratch, tables):
    flights = read_table(spark, tables, "flights")
    landing, state = scratch + "/landing", scratch + "/state"
    _two_arrivals(flights, landing, lambda: feeds.run_route_scorecard(spark, landing, state))
    want = routes.route_scorecard(flights)
    assert _sorted(feeds.read_route_scorecard(spark, state), want.columns) == _sorted(want, want.columns)


def test_revision_upsert_stream_ignores_order_and_repeats(spark, scratch, tables):
    flights = read_table(spark, tables, "flights")
    revs = read_table(spark, tables, "flight_revisions")
    landing, state = scratch + "/landing", scratch + "/state"
    feeds.init_flights_table(spark, flights, state)
    # Newer revisions arrive first here: an older one must not override them.
    newer = revs.where(F.col("loaded_at") >= F.lit("2015-09-01").cast("timestamp"))
    older = revs.where(F.col("loaded_at") < F.lit("2015-09-01").cast("timestamp"))
    newer.coalesce(1).write.parquet(landing + "/arrival_0")
    feeds.run_revision_upsert(spark, landing, state)
    older.coalesce(1).write.parquet(landing + "/arrival_1")
    feeds.run_revision_upsert(spark, landing, state)
    feeds.run_revision_upsert(spark, landing, state)
    want = revisions.upsert_flight_revisions(flights, revs)
    assert _sorted(feeds.read_revision_upsert(spark, state), want.columns) == _sorted(want, want.columns)


def test_revision_dedup_stream(spark, scratch, tables):
    revs = read_table(spark, tables, "flight_revisions")
    landing, state = scratch + "/landing", scratch + "/state"
    _stored_order_arrivals(revs, landing, lambda: feeds.run_revision_dedup(spark, landing, state, files_per_batch=1))
    got = feeds.read_revision_dedup(spark, state)
    assert got.count() == revs.select("revision_id").distinct().count()
    assert _sorted(got, revs.columns) == _sorted(revs.distinct(), revs.columns)


def test_line_streams(spark, scratch, tables):
    lines = read_table(spark, tables, "flight_lines")
    landing, state_a, state_b = scratch + "/landing", scratch + "/ingest", scratch + "/errors"
    for _ in _write_line_files(lines, landing):
        feeds.run_line_ingest(spark, landing, state_a)
        feeds.run_parse_errors(spark, landing, state_b)
    feeds.run_line_ingest(spark, landing, state_a)
    want = raw_lines.read_flight_lines(lines)
    got = feeds.read_line_ingest(spark, state_a)
    assert got.columns == want.columns
    assert _sorted(got, want.columns) == _sorted(want, want.columns)
    errors = raw_lines.parse_error_report(lines)
    assert _sorted(feeds.read_parse_errors(spark, state_b), errors.columns) == _sorted(errors, errors.columns)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_files_are_read_in_blocks_with_exact_line_numbers(spark, scratch, tables, line_end):
    lines = read_table(spark, tables, "flight_lines")
    folder = scratch + "/with space+'quote'%20"
    files = list(_write_line_files(lines, folder, line_end))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert read_text_lines(spark, folder).select("file_name", "block").distinct().count() > 2 * len(files)
        got = read_text_files(spark, folder)
        assert _sorted(got, lines.columns) == _sorted(lines, lines.columns)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_text_reports_on_a_folder_of_files(spark, scratch, tables):
    lines = read_table(spark, tables, "flight_lines")
    list(_write_line_files(lines, scratch + "/files", "\r\n"))
    got = jobs.on_time_text_reports(spark, scratch + "/files", report_root=scratch + "/reports")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(tables), ON_TIME_TEXT_REPORTS_SQL))
    text = [r[0] for r in spark.read.text(scratch + "/reports/haul_statistics").collect()]
    assert text and all("Total Flights: " in t for t in text)
    with pytest.raises(AnalysisException):
        jobs.on_time_text_reports(spark, scratch + "/files", report_root=scratch + "/reports")
    assert [r[0] for r in spark.read.text(scratch + "/reports/haul_statistics").collect()] == text


def test_parse_errors_are_counted_on_over_restarts_without_a_state_store(spark, scratch, tables):
    lines = read_table(spark, tables, "flight_lines")
    landing, state = scratch + "/landing", scratch + "/errors"
    for _ in _write_line_files(lines, landing):
        feeds.run_parse_errors(spark, landing, state, files_per_batch=1)
    want = raw_lines.parse_error_report(lines)
    assert _sorted(feeds.read_parse_errors(spark, state).na.fill(""), want.columns) == _sorted(want.na.fill(""), want.columns)
    assert not os.path.exists(state.removeprefix("file:") + "/_checkpoint/state")


def test_added_counts_take_each_batch_once(spark, scratch):
    table = KeyedTable(spark, scratch + "/counts", "p")
    combine = add_by_key(["p", "k"], "n")
    first = spark.createDataFrame([("a", None, 2), ("a", "x", 1), ("b", "x", 5)], "p string, k string, n bigint")
    second = spark.createDataFrame([("a", None, 3), ("a", "y", 4)], first.schema)
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        table.merge(batch, batch_id, combine)
    assert {tuple(r) for r in table.read().select("p", "k", "n").collect()} == {("a", None, 5), ("a", "x", 1), ("a", "y", 4), ("b", "x", 5)}


def test_keyed_table_merge_is_idempotent(spark, scratch):
    table = KeyedTable(spark, scratch + "/kt", "p")
    combine = replace_by_key(["k"])
    first = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 3)], "k int, p string, v int")
    second = spark.createDataFrame([(2, "a", 20)], "k int, p string, v int")
    table.merge(first, 0, combine)
    table.merge(second, 1, combine)
    table.merge(second, 1, combine)
    assert sorted(tuple(r) for r in table.read().select("k", "p", "v").collect()) == [(1, "a", 1), (2, "a", 20), (3, "b", 3)]


def test_daily_revision_counts_stream(spark, scratch, tables):
    revs = read_table(spark, tables, "flight_revisions")
    landing, state = scratch + "/landing", scratch + "/state"
    _stored_order_arrivals(revs, landing, lambda: feeds.run_daily_revision_counts(spark, landing, state, files_per_batch=1))
    want = (
        revs.groupBy(F.window("loaded_at", "1 day").start.alias("window_start"), "op")
        .agg(F.countDistinct("revision_id").alias("revisions"))
    )
    got = feeds.read_daily_revision_counts(spark, state)
    assert _sorted(got, want.columns) == _sorted(want, want.columns)
    # Late rows change days that were listed before; the last row of each closed day holds.
    listed = feeds.read_closed_daily_revision_counts(spark, state)
    last = listed.groupBy("window_start", "op").agg(F.max_by("revisions", "batch").alias("revisions"))
    newest = want.agg(F.max("window_start")).first()[0]
    assert _sorted(last, want.columns) == _sorted(want.where(F.col("window_start") < newest), want.columns)
    assert listed.count() > last.count()


def test_line_split_writer(spark, scratch, tables):
    from contrail.sources.tables import read_versioned

    lines = read_table(spark, tables, "flight_lines")
    raw_lines.write_line_split(spark, lines, scratch + "/split")
    ok = read_versioned(spark, scratch + "/split", "flights")
    bad = read_versioned(spark, scratch + "/split", "quarantine")
    assert ok.count() + bad.count() == lines.count()


def test_continuous_scorecard_query(spark, scratch, tables):
    flights = read_table(spark, tables, "flights")
    landing, state = scratch + "/landing", scratch + "/state"
    flights.where("month <= 6").coalesce(1).write.parquet(landing + "/arrival_0")
    query = feeds.run_route_scorecard(spark, landing, state, processing_time="1 second")
    try:
        query.processAllAvailable()
        flights.where("month > 6").coalesce(1).write.parquet(landing + "/arrival_1")
        query.processAllAvailable()
    finally:
        query.stop()
    want = routes.route_scorecard(flights)
    assert _sorted(feeds.read_route_scorecard(spark, state), want.columns) == _sorted(want, want.columns)


def test_scorecard_stream_survives_a_crash_inside_a_batch(spark, scratch, tables, monkeypatch):
    flights = read_table(spark, tables, "flights")
    landing, state = scratch + "/landing", scratch + "/state"
    flights.coalesce(1).write.parquet(landing + "/arrival_0")
    real_merge = KeyedTable.merge
    calls = {"n": 0}

    def crash_after_write(self, batch, batch_id, combine):
        # The first batch writes its rows, then dies before its commit record.
        calls["n"] += 1
        if calls["n"] == 1:
            merged = combine(None, batch)
            merged.write.mode("overwrite").parquet(self.root + f"/b={batch_id:020d}/_part=partial")
            raise RuntimeError("simulated crash inside a micro-batch")
        return real_merge(self, batch, batch_id, combine)

    monkeypatch.setattr(KeyedTable, "merge", crash_after_write)
    with pytest.raises(Exception):
        feeds.run_route_scorecard(spark, landing, state)
    feeds.run_route_scorecard(spark, landing, state)
    feeds.run_route_scorecard(spark, landing, state)
    want = routes.route_scorecard(flights)
    assert _sorted(feeds.read_route_scorecard(spark, state), want.columns) == _sorted(want, want.columns)


def test_folded_revisions_are_not_read_again(spark, scratch, tables):
    flights, revs = read_table(spark, tables, "flights"), read_table(spark, tables, "flight_revisions")
    landing, state = scratch + "/in", scratch + "/state"
    feeds.init_flights_table(spark, flights, state)
    late_first = F.pmod(F.xxhash64("revision_id"), F.lit(3))  # so that older revisions of a flight come after folded newer ones
    for k in range(3):
        revs.where(late_first == k).coalesce(1).write.parquet(f"{landing}/arrival_{k}")
        feeds.run_revision_upsert(spark, landing, state)
        if k < 2:
            feeds.fold_revision_upsert(spark, state)
            assert not [f for f in feeds.read_revision_upsert(spark, state).inputFiles() if "/revisions/" in f]
    want = revisions.upsert_flight_revisions(flights, revs)
    assert _sorted(feeds.read_revision_upsert(spark, state), want.columns) == _sorted(want, want.columns)


def test_revision_upsert_stream_survives_a_crash_inside_a_batch(spark, scratch, tables, monkeypatch):
    flights = read_table(spark, tables, "flights")
    revs = read_table(spark, tables, "flight_revisions")
    landing, state = scratch + "/landing", scratch + "/state"
    feeds.init_flights_table(spark, flights, state)
    revs.coalesce(1).write.parquet(landing + "/arrival_0")
    real_merge = KeyedTable.merge
    calls = {"n": 0}

    def crash_before_commit(self, batch, batch_id, combine):
        # The first feed batch dies after reading the table and before writing anything back.
        calls["n"] += 1
        if calls["n"] == 1:
            combine(self.read(before=batch_id), batch).count()
            raise RuntimeError("simulated crash inside a micro-batch")
        return real_merge(self, batch, batch_id, combine)

    monkeypatch.setattr(KeyedTable, "merge", crash_before_commit)
    with pytest.raises(Exception):
        feeds.run_revision_upsert(spark, landing, state)
    feeds.run_revision_upsert(spark, landing, state)
    want = revisions.upsert_flight_revisions(flights, revs)
    assert _sorted(feeds.read_revision_upsert(spark, state), want.columns) == _sorted(want, want.columns)


def test_revision_upsert_stream_survives_a_crash_after_a_commit(spark, scratch, tables, monkeypatch):
    flights = read_table(spark, tables, "flights")
    revs = read_table(spark, tables, "flight_revisions")
    landing, state = scratch + "/landing", scratch + "/state"
    feeds.init_flights_table(spark, flights, state)
    revs.coalesce(1).write.parquet(landing + "/arrival_0")
    real_merge = KeyedTable.merge

    def crash_after_commit(self, batch, batch_id, combine):
        real_merge(self, batch, batch_id, combine)
        raise RuntimeError("simulated crash after the commit record")

    monkeypatch.setattr(KeyedTable, "merge", crash_after_commit)
    with pytest.raises(Exception):
        feeds.run_revision_upsert(spark, landing, state)
    monkeypatch.undo()
    want = revisions.upsert_flight_revisions(flights, revs)
    open_reader = feeds.read_revision_upsert(spark, state)
    assert _sorted(open_reader, want.columns) == _sorted(want, want.columns)
    feeds.run_revision_upsert(spark, landing, state)
    # A reader that began before the restart still finds its files.
    assert _sorted(open_reader, want.columns) == _sorted(want, want.columns)
    assert _sorted(feeds.read_revision_upsert(spark, state), want.columns) == _sorted(want, want.columns)


def test_a_small_batch_writes_only_its_own_rows(spark, scratch, tables):
    revs = read_table(spark, tables, "flight_revisions").dropDuplicates(["id"]).limit(5)
    landing, state = scratch + "/landing", scratch + "/state"
    feeds.init_flights_table(spark, read_table(spark, tables, "flights"), state)
    revs.coalesce(1).write.parquet(landing + "/arrival_0")
    feeds.run_revision_upsert(spark, landing, state)
    assert KeyedTable(spark, state + "/revisions", "batch").read().count() == 5


def test_appended_batches_are_written_by_the_tasks_that_hold_them(spark, scratch):
    table = KeyedTable(spark, scratch + "/kt", "batch")
    for _ in range(2):
        table.append_in_place(spark.range(0, 100, 1, 4), 0)
    table.append_in_place(spark.range(100, 100), 1)
    table.append_in_place(spark.range(100, 120, 1, 2), 2)
    rows = table.read()
    assert sorted(r.id for r in rows.collect()) == list(range(120))
    files = rows.select("batch", F.input_file_name()).distinct().groupBy("batch").count().collect()
    assert {r.batch: r["count"] for r in files} == {0: 4, 2: 2}
