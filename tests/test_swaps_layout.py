"""Aircraft swaps against every possible matching, and the file layout for selections."""

import os
import random
from functools import cache

from pyspark.sql import functions as F

from contrail import jobs
from contrail.sources.sinks import read_snapshot

LEGS = """id long, tail_number string, year int, month int, day int, airline string, origin_airport string, destination_airport string,
    scheduled_departure int, scheduled_arrival int, cancelled int"""


def clock(minutes):
    return minutes // 60 * 100 + minutes % 60


def best_matching(ready, leaving):
    """(matched departures, total wait) over all matchings: most departures first, then the shortest wait."""

    @cache
    def best(k, free):
        if k == len(leaving):
            return 0, 0
        options = [best(k + 1, free)]
        for i in free:
            if ready[i] <= leaving[k]:
                n, cost = best(k + 1, free - {i})
                options.append((n - 1, cost + leaving[k] - ready[i]))
        return min(options)

    n, cost = best(0, frozenset(range(len(ready))))
    return -n, cost


def test_selection_reads_few_files(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    ranges = jobs.snapshot_for_selections(spark, tables, snapshot_root=scratch).collect()
    flights = spark.read.parquet(os.path.join(tables, "flights.parquet"))
    written = read_snapshot(spark, scratch, "flights")
    assert written.columns == flights.columns
    assert written.exceptAll(flights).isEmpty() and flights.exceptAll(written).isEmpty()
    assert max(r.rows_written for r in ranges) < 4 * flights.count() / len(ranges)
    chosen = flights.groupBy("origin_airport", "destination_airport", "airline").count().orderBy(F.desc("count"), "airline").limit(300).collect()
    for c in chosen:
        files = [
            r for r in ranges
            if all(r[f"first_{k}"] <= c[k] <= r[f"last_{k}"] for k in ("origin_airport", "destination_airport", "airline"))
        ]
        assert 1 <= len(files) <= len(ranges) / 10, c


def test_layout_of_odd_tables(spark, scratch):
    from contrail.operators.curve import along_curve

    rows = [(i, None if i % 5 == 0 else "ab"[i % 2], None) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    for given in (df, df.limit(0)):
        assert sorted(along_curve(given, ["a", "b"], ["id"], 7).collect()) == sorted(given.collect())
    hot = along_curve(df.where("a = 'a'"), ["a", "b"], ["id"], 4).groupBy(F.spark_partition_id()).count().collect()
    assert len(hot) == 4  # one combination of values fills several files
