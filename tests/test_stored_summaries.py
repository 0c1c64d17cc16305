"""Results that are stored once and then kept up to date, against the same worked out from scratch."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import delay_summaries, stored_scorecard
from contrail.plans.revisions import apply_revisions
from contrail.plans.routes import route_scorecard
from contrail.sources.parquet import read_table
from contrail.sources.tables import committed_versions


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return read_table(spark, folder, "flights"), read_table(spark, folder, "flight_revisions")


def test_scorecard_follows_the_feed_however_it_is_split(spark, odd, scratch):
    flights, feed = odd
    stored_scorecard.start_scorecard(spark, flights, scratch)
    assert rows(stored_scorecard.read_scorecard(spark, scratch)) == rows(route_scorecard(flights.distinct()))
    assert not stored_scorecard.correct_scorecard(spark, flights, feed.limit(0), scratch)
    # Runs out of order, overlapping and repeated; with fold_after=3 some of them store the whole scorecard again.
    part = F.pmod(F.xxhash64("revision_id"), F.lit(5))
    runs = [part == 4, part.isin(1, 4), part == 0, part.isin(0, 2), part == 3]
    for run in runs:
        assert stored_scorecard.correct_scorecard(spark, flights, feed.where(run), scratch, fold_after=3)
    want = rows(route_scorecard(apply_revisions(flights, feed)))
    assert rows(stored_scorecard.read_scorecard(spark, scratch)) == want
    before = committed_versions(spark, scratch)
    assert not stored_scorecard.correct_scorecard(spark, flights, feed, scratch, fold_after=3)
    assert committed_versions(spark, scratch) == before


def test_a_run_stores_changed_groups_only(spark, odd, scratch):
    flights, feed = odd
    stored_scorecard.start_scorecard(spark, flights, scratch)
    stored_scorecard.correct_scorecard(spark, flights, feed.limit(3), scratch)
    last = committed_versions(spark, scratch)[-1]
    assert spark.read.parquet(f"{scratch}/v={last}/changes").count() <= 6


def test_deleted_and_regrouped_flights(spark, odd, scratch):
    one = odd[0].distinct().orderBy("id").limit(2)
    first, second = (r["id"] for r in one.orderBy("id").collect())
    schema = odd[1].schema
    restated = one.where(F.col("id") == second).select(
        F.lit(2).alias("revision_id"), "id", F.lit("U").alias("op"), F.lit("2015-03-01").cast("timestamp").alias("loaded_at"),
        *[F.lit(None).cast("string").alias(c) if c == "airline" else F.col(c) for c in one.columns if c != "id"])
    deleted = spark.createDataFrame([(1, first, "D", None, *[None] * (len(schema) - 4))], schema).withColumn("loaded_at", F.lit("2015-03-01").cast("timestamp"))
    stored_scorecard.start_scorecard(spark, one, scratch)
    stored_scorecard.correct_scorecard(spark, one, deleted.unionByName(restated), scratch)
    left = stored_scorecard.read_scorecard(spark, scratch).collect()
    assert len(left) == 1 and left[0].airline is None


@pytest.mark.parametrize("period", [(date(2015, 1, 1), date(2015, 12, 31)), (date(2015, 1, 15), date(2015, 1, 15)), (date(2015, 6, 1), date(2015, 8, 31)), (date(2014, 1, 1), date(2014, 2, 1))])
def test_percentiles_of_any_period(spark, data_root, tmp_path_factory, period):
    flights = read_table(spark, f"{data_root}/sf0.01", "flights")
    root = str(tmp_path_factory.getbasetemp() / "summaries")
    if not committed_versions(spark, root):
        # January comes first and incomplete, then the other months, then the whole of January again.
        delay_summaries.add_days(spark, flights.where("month = 1 and id % 2 = 0"), root)
        delay_summaries.add_days(spark, flights.where("month > 1"), root)
        delay_summaries.add_days(spark, flights.where("month = 1"), root)
    inside = flights.where(F.make_date("year", "month", "day").between(*period) & F.col("arrival_delay").isNotNull())
    values = {r.airline: sorted(r.v) for r in inside.groupBy("airline").agg(F.collect_list("arrival_delay").alias("v")).collect()}
    got = {r.airline: r for r in delay_summaries.delay_percentiles(spark, root, *period).collect()}
    assert got.keys() == values.keys()
    for airline, v in values.items():
        assert got[airline].n == len(v)
        for q, found in ((0.5, got[airline].p50_approx), (0.9, got[airline].p90_approx)):
            rank = -(-round(q * 10) * len(v) // 10)
            assert found in v
            assert sum(x < found for x in v) <= rank + 0.02 * len(v) and sum(x <= found for x in v) >= rank - 0.02 * len(v)


def test_periods_are_answered_without_the_flights(spark, data_root, scratch):
    jobs.delay_percentiles_any_period(spark, f"{data_root}/sf0.001", root=scratch)
    assert jobs.delay_percentiles_any_period(spark, "/no/such/folder", first_day="2015-01-01", last_day="2015-12-31", root=scratch).count() > 5
