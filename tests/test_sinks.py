"""Readers and writers: CSV, reports, snapshots, versioned tables, quarantines and SQL helpers."""

import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import quality, raw_lines, revisions
from contrail.sources.csv import read_csv, read_csv_inferred
from contrail.sources.parquet import read_star, read_table
from contrail.sources.sinks import read_snapshot, snapshot_report, write_report, write_snapshot
from contrail.sources.sql import parameterized_sql, register_views
from contrail.sources.tables import read_versioned, write_versioned


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def test_csv_header_case_slash_and_spaces(spark, tmp_path):
    # Made-up airport rows with a trailing space and a lower-case header.
    (tmp_path / "airports.csv").write_text(
        "iata_code,Airport,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE\nAAA,Name ,City,,USA,1.5,\n"
    )
    for path in (str(tmp_path), str(tmp_path) + "/"):
        row = read_csv(spark, path, "airports").first()
        assert row.airport_code == "AAA" and row.airport == "Name " and row.state is None and row.longitude is None


def test_csv_inferred_types(spark, tmp_path):
    (tmp_path / "flights.csv").write_text("YEAR,AIRLINE,SCHEDULED_DEPARTURE\n2015,AA,0005\n2015,B6,1200\n")
    df = read_csv_inferred(spark, str(tmp_path), "flights")
    assert dict(df.dtypes) == {"year": "int", "airline": "string", "scheduled_departure": "int"}
    assert sorted(r.scheduled_departure for r in df.collect()) == [5, 1200]


def test_report_layouts_and_no_overwrite(spark, scratch, tables):
    lines = read_table(spark, tables, "flight_lines")
    path = scratch + "/haul"
    write_report(raw_lines.haul_statistics(lines), path, "haul", ["haul"])
    text = [r.value for r in spark.read.text(path).collect()]
    assert text and all("\tTotal Flights: " in t and ", Avg Distance: " in t for t in text)
    with pytest.raises(Exception):
        write_report(raw_lines.haul_statistics(lines), path, "haul", ["haul"])
    apath = scratch + "/airline"
    write_report(raw_lines.airline_departure_delay(lines), apath, "airline_delay", ["airline"])
    assert all(len(r.value.split("\t")) == 2 for r in spark.read.text(apath).collect())
    wpath = scratch + "/weekday"
    write_report(raw_lines.weekday_delay(lines), wpath, "weekday_delay", ["day_of_week"])
    assert all(r.value.startswith("Day of Week: ") and "\tAverage Delay: " in r.value for r in spark.read.text(wpath).collect())


def test_snapshot_replaces_and_round_trips(spark, scratch, tables):
    star = read_star(spark, tables)
    root = scratch + "/snap"
    write_snapshot(spark, {k: v.limit(5) for k, v in star.items()}, root)
    version = write_snapshot(spark, star, root)
    back = read_snapshot(spark, root, "flights")
    assert sorted(back.select(*star["flights"].columns).collect()) == sorted(star["flights"].collect())
    report = {(r.table_name, r.year, r.month): r.rows_written for r in snapshot_report(spark, root, version).collect()}
    assert report[("airports", None, None)] == star["airports"].count()
    assert sum(v for (t, _, _), v in report.items() if t == "flights") == star["flights"].count()
    plan = back.where("year = 2015 AND month = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan


def test_dedupe_in_place_and_idempotent_merge(spark, scratch, tables):
    flights = read_table(spark, tables, "flights")
    revs = read_table(spark, tables, "flight_revisions")
    root = scratch + "/flights_table"
    write_versioned(spark, root, {"flights": flights})
    quality.dedupe_table_in_place(spark, root)
    deduped = read_versioned(spark, root, "flights")
    assert deduped.count() == flights.select("id").distinct().count()
    revisions.merge_revisions_into(spark, root, revs)
    once = sorted(read_versioned(spark, root, "flights").collect())
    revisions.merge_revisions_into(spark, root, revs)
    assert sorted(read_versioned(spark, root, "flights").collect()) == once
    assert once == sorted(revisions.upsert_flight_revisions(flights, revs).collect())


def test_validated_split_is_complete(spark, scratch, tables):
    star = read_star(spark, tables)
    root = scratch + "/validated"
    quality.write_validated(spark, star["flights"], star["airlines"], star["airports"], root)
    clean = read_versioned(spark, root, "clean")
    quarantine = read_versioned(spark, root, "quarantine")
    assert clean.count() + quarantine.count() == star["flights"].count()
    counts = {r.rule: r.failed_rows for r in quality.validate_flights(star["flights"], star["airlines"], star["airports"]).collect()}
    exploded = quarantine.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()
    for r in exploded:
        assert counts[r.rule] == r["count"]


def test_quarantine_split_is_complete(spark, tables):
    lines = read_table(spark, tables, "flight_lines")
    ok, bad = raw_lines.split_flight_lines(lines)
    assert ok.count() + bad.count() == lines.count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"header", "short", "bad_value"}


def test_views_and_bound_parameters(spark, tables):
    register_views({"flights": read_table(spark, tables, "flights")})
    n = parameterized_sql(spark, "SELECT count(*) AS n FROM flight WHERE origin_airport = :o", o="JFK").first().n
    assert n == read_table(spark, tables, "flights").where("origin_airport = 'JFK'").count()


def test_scale_settings_size_partitions():
    from contrail.session import scale_settings

    small = scale_settings(10 << 20, cores=8)
    big = scale_settings(100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_raw_files_round_trip(spark, tmp_path, tables):
    from contrail.sources.lines import read_flight_files

    lines = read_table(spark, tables, "flight_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for name in names:
        text = [r[0] for r in lines.where(F.col("file_name") == name).orderBy("line_number").select("line").collect()]
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(t + "\n" for t in text), encoding="utf-8")
    got = read_flight_files(spark, str(tmp_path))
    want = raw_lines.read_flight_lines(lines)
    cols = [c for c in want.columns if c != "fields"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_id_range_predicates_cover_each_row_once(spark):
    from contrail.sources.jdbc import id_range_predicates

    ids = spark.createDataFrame([(None,), (-50,), (0,), (1,), (7,), (99,), (100,), (101,), (10**12,)], "id long")
    for lo, hi, parts in [(0, 100, 7), (1, 1, 4), (0, 3, 16), (-5, 10**6, 64)]:
        preds = id_range_predicates("id", lo, hi, parts)
        hits = [ids.where(p).count() for p in preds]
        assert sum(hits) == ids.count()
        flags = ids.select(*[F.expr(f"coalesce({p}, false)").cast("int").alias(f"p{i}") for i, p in enumerate(preds)])
        assert all(sum(r) == 1 for r in flags.collect())


def test_failed_snapshot_leaves_the_previous_one(spark, scratch, tables):
    star = read_star(spark, tables)
    root = scratch + "/snap_fail"
    write_snapshot(spark, star, root)
    broken = dict(star)
    # The last part fails while it is written, after the flights part has been written.
    broken["cancellation"] = star["cancellation"].withColumn(
        "cancellation_description", F.raise_error(F.lit("write interrupted for the test"))
    )
    with pytest.raises(Exception):
        write_snapshot(spark, broken, root)
    back = read_snapshot(spark, root, "cancellation")
    assert sorted(back.collect()) == sorted(star["cancellation"].collect())
    assert read_snapshot(spark, root, "flights").count() == star["flights"].count()
