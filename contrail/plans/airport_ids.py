"""Which airport each numeric October id stands for, told from the reported route distances.

October names airports by numbers that no dimension knows. A route's distance
limits where its two ends can lie, so every id starts with the places that
have some other airport at the distance of its routes. Each round keeps the
places whose routes lead to a place still possible for the partner, until
nothing changes. Ids with one place left are assigned. All of it runs on
distinct routes and airports; the flights are only read to reduce them to routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.distance_join import pairs_within
from contrail.schema import KM_PER_MILE
from contrail.session import ensure_checkpoint_dir
from contrail.sources.tables import write_versioned

OCTOBER = 10
# Shorter routes are reported with this distance.
LEAST_MILES = 31
# Share of an id's routes that must agree with its place; a few distances are misreported.
AGREEMENT = 0.9


def _october_routes(flights: DataFrame) -> DataFrame:
    """(airport_id, partner, distance, flights) of October rows between numeric ids, in both directions."""
    is_id = lambda c: F.col(c).rlike(r"\A[0-9]+\z")
    routes = (
        flights.where((F.col("month") == OCTOBER) & (is_id("origin_airport") | is_id("destination_airport")))
        .groupBy("origin_airport", "destination_airport", "distance")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    ends = F.array(*[F.struct(F.col(a).alias("airport_id"), F.col(b).alias("partner")) for a, b in (("origin_airport", "destination_airport"), ("destination_airport", "origin_airport"))])
    both = routes.select(F.explode(ends).alias("e"), "distance", "flights").select("e.*", "distance", "flights").where(is_id("airport_id"))
    partner = F.when(is_id("partner") & (F.col("partner") != F.col("airport_id")), F.col("partner"))
    return both.withColumn("partner", partner).groupBy("airport_id", "partner", "distance").agg(F.sum("flights").alias("flights"))


def _best(votes: DataFrame) -> DataFrame:
    """(airport_id, place) of the places whose votes come close to the id's best one."""
    top = F.max("votes").over(Window.partitionBy("airport_id"))
    return votes.withColumn("top", top).where(F.col("votes") >= AGREEMENT * F.col("top")).select("airport_id", "place").checkpoint()


def restore_october_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per numeric October id: the airport code it stands for (null when undecided) and its number of partner ids.

    Codes at the same coordinates can't be told apart and are dealt in order, each to one id.
    """
    ensure_checkpoint_dir(flights.sparkSession)
    routes = _october_routes(flights).checkpoint()
    partners = routes.groupBy("airport_id").agg(F.count_distinct("partner").alias("partners"))
    measured = routes.where(F.col("partner").isNotNull() & F.col("distance").isNotNull())
    # A reported distance is rounded, so the places may lie a mile nearer or farther.
    miles = F.greatest(F.col("distance"), F.lit(LEAST_MILES))
    legs = measured.withColumn("miles", F.explode(F.array(miles - 1, miles, miles + 1)))

    located = airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    places = located.groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).agg(
        F.array_sort(F.collect_set("airport_code")).alias("codes")
    ).withColumn("key", F.col("codes")[0])
    longest = measured.agg(F.max("distance")).first()[0] or 0
    apart = pairs_within(places, (longest + 2) * KM_PER_MILE).select(
        F.col("key1").alias("place"), F.col("key2").alias("other"), F.greatest(F.round(F.col("distance_km") / KM_PER_MILE), F.lit(LEAST_MILES)).cast("int").alias("miles")
    )
    shared = places.where(F.size("codes") > 1).select(F.col("key").alias("place"), F.col("key").alias("other"), F.lit(LEAST_MILES).alias("miles"))
    apart = apart.unionByName(shared).checkpoint()

    route = F.struct("partner", "distance")
    possible = _best(legs.join(apart.select("place", "miles").distinct(), "miles").groupBy("airport_id", "place").agg(F.count_distinct(route).alias("votes")))
    left, before = possible.count(), None
    while left != before:  # the places only ever get fewer
        partner = possible.select(F.col("airport_id").alias("partner"), F.col("place").alias("other"))
        agreeing = legs.join(possible, "airport_id").join(apart, ["place", "miles"]).join(partner, ["partner", "other"])
        possible = _best(agreeing.groupBy("airport_id", "place").agg(F.count_distinct(route).alias("votes")))
        left, before = possible.count(), left

    decided = possible.groupBy("airport_id").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    turn = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("partners"), "airport_id"))
    named = decided.join(partners, "airport_id").withColumn("turn", turn).join(places.select(F.col("key").alias("place"), "codes"), "place")
    named = named.select("airport_id", "place", F.get("codes", F.col("turn") - 1).alias("airport_code")).where(F.col("airport_code").isNotNull())

    # Assigned ids must agree with the distances of most flights to other assigned ids. One that goes may have held up others.
    while True:
        named = named.checkpoint()
        other = named.select(F.col("airport_id").alias("partner"), F.col("place").alias("other"))
        known = measured.join(named, "airport_id").join(other, "partner").join(apart.withColumnRenamed("miles", "actual"), ["place", "other"], "left")
        fits = F.coalesce(F.abs(F.col("actual") - miles) <= 1, F.lit(False))
        share = F.sum(F.when(fits, F.col("flights")).otherwise(0)) / F.sum("flights")
        wrong = known.groupBy("airport_id").agg(share.alias("fit")).where(F.col("fit") < AGREEMENT).checkpoint()
        if wrong.isEmpty():
            return partners.join(named, "airport_id", "left").select("airport_id", "airport_code", "partners")
        named = named.join(wrong, "airport_id", "left_anti")


def write_restored_star(spark: SparkSession, star: dict[str, DataFrame], restored: DataFrame, root: str) -> str:
    """Write the star below root as a committed version, with assigned October ids in flights replaced by their codes.

    The ids and what they stand for are written beside it as october_airports.
    """
    flights = star["flights"]
    columns = flights.columns
    codes = restored.where(F.col("airport_code").isNotNull())
    for column in ("origin_airport", "destination_airport"):
        match = codes.select(F.col("airport_id").alias("_id"), F.col("airport_code").alias("_code"))
        joined = flights.join(match, (F.col("month") == OCTOBER) & (F.col(column) == F.col("_id")), "left")
        flights = joined.withColumn(column, F.coalesce("_code", column)).select(*columns)
    return write_versioned(spark, root, star | {"flights": flights, "october_airports": restored})


def full_year_airport_report(flights: DataFrame, airports: DataFrame, october_airports: DataFrame) -> DataFrame:
    """Per origin airport over the whole year: departures, cancellations, mean departure delay and busiest month.

    flights and october_airports are those that write_restored_star stored. october_id is the id whose
    October departures count under the airport; an id without an airport is listed under itself.
    """
    monthly = flights.groupBy(F.col("origin_airport").alias("airport"), "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("cancelled") == 1).alias("cancelled"), F.sum("departure_delay").alias("minutes"), F.count("departure_delay").alias("delays")
    )
    yearly = monthly.groupBy("airport").agg(
        F.sum("n").alias("departures"), F.sum("cancelled").alias("cancelled_flights"), (F.sum("minutes") / F.sum("delays")).alias("avg_departure_delay"),
        F.max_by("month", F.struct("n", -F.col("month"))).alias("busiest_month"), F.bool_or(F.col("month") == OCTOBER).alias("in_october"),
    )
    ids = october_airports.select(F.coalesce("airport_code", "airport_id").alias("airport"), F.col("airport_id").alias("october_id"))
    named = airports.select(F.col("airport_code").alias("airport"), F.col("airport").alias("airport_name"), "city", "state")
    return yearly.join(ids, "airport", "left").join(named, "airport", "left").select(
        "airport", F.when(F.col("in_october"), F.col("october_id")).alias("october_id"), "airport_name", "city", "state",
        "departures", "cancelled_flights", "avg_departure_delay", "busiest_month",
    )
