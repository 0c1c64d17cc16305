"""Approximate aggregates: percentiles, distinct aircraft and heavy-hitter routes.

All three are single aggregates whose per-group state is a bounded sketch
(or a count), merged map-side before the shuffle, so a carrier or route with
a large share of the rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# Distinct counts use sketches of 2^14 buckets: exact for small groups, within about 1% for large ones.
DISTINCT_BUCKETS_LOG2 = 14


def approx_delay_percentiles(flights: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier, with the exact n.

    The sketch's rank error is n / accuracy, well inside one percent of n.
    """
    measured = flights.where(F.col("arrival_delay").isNotNull())
    return measured.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("arrival_delay", [0.5, 0.9], accuracy).alias("q"),
    ).select("airline", "n", F.col("q")[0].alias("p50_approx"), F.col("q")[1].alias("p90_approx"))


def approx_distinct_tails(flights: DataFrame) -> DataFrame:
    """Estimated distinct non-null tail numbers per carrier and month, from one sketch per group; 0 for a group without any."""
    sketch = F.hll_sketch_agg("tail_number", DISTINCT_BUCKETS_LOG2)
    return flights.groupBy("airline", "month").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("approx_tails"))


def heavy_hitter_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Directed routes carrying at least min_share of all flights, with their counts.

    The number of distinct routes is bounded by the airports, so counting
    every route with partial aggregation is cheaper than a frequency sketch
    and its counts are exact; the share threshold is a scalar subquery.
    """
    total = flights.agg(F.count(F.lit(1)).alias("n"))
    per_route = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("est_flights")
    )
    return per_route.where(F.col("est_flights") >= F.lit(min_share) * total.select("n").scalar())


HEAVY_HITTER_ROUTES_SQL = """
SELECT origin_airport, destination_airport, count(*) AS est_flights FROM flights GROUP BY 1, 2
HAVING count(*) >= 0.002 * (SELECT count(*) FROM flights)
"""
