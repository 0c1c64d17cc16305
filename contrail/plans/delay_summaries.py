"""Delay percentiles of any period, answered from a small stored summary per carrier and day.

A summary is a mergeable quantile sketch, so the summaries of a period add up
to that of the whole period, and the flights are read once, when their day is stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.clock import flight_date
from contrail.sources.tables import committed_versions, read_versions, write_versioned

PART = "summaries"
# Values a sketch keeps per level. With 400, ranks are off by under 1% of the rows.
SKETCH_SIZE = 400
FIRST_DAY, LAST_DAY = date(2015, 6, 1), date(2015, 8, 31)


def add_days(spark: SparkSession, flights: DataFrame, root: str) -> None:
    """Store the summaries of the days that flights holds. Other days stay as they are; a day stored before is replaced."""
    delay = F.col("arrival_delay").cast("long")
    daily = flights.groupBy("airline", flight_date().alias("flight_date")).agg(
        F.count("arrival_delay").alias("n"), F.kll_sketch_agg_bigint(delay, F.lit(SKETCH_SIZE)).alias("sketch")
    )
    write_versioned(spark, root, {PART: daily})


def delay_percentiles(spark: SparkSession, root: str, first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> DataFrame:
    """(airline, n, p50_approx, p90_approx) of the arrival delays from first_day to last_day, both included."""
    versions = committed_versions(spark, root)
    days = read_versions(spark, root, PART, versions).where(F.col("flight_date").between(first_day, last_day))
    if len(versions) > 1:
        newest = days.groupBy("flight_date").agg(F.max("version").alias("version"))
        days = days.join(newest, ["flight_date", "version"])
    merged = days.where("n > 0").groupBy("airline").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    at = lambda rank: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast("int")
    return merged.select("airline", "n", at(0.5).alias("p50_approx"), at(0.9).alias("p90_approx"))
