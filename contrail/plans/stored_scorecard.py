"""A stored route scorecard that follows the correction feed.

A run of the feed works out which flights it changes. Each of them leaves its
old group and joins its new one, so the run stores signed counts for the touched
groups and nothing else. The scorecard is the sum of what is stored. The
revision that each flight was last counted with is stored too: one that is older or
was seen before changes nothing, so runs may be repeated, and the feed may come in any order.
Both are committed together, so a run that dies leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.latest import latest_per_key, one_per_key
from contrail.plans.revisions import UPSERT_FLIGHT_REVISIONS_SQL, last_revisions
from contrail.plans.routes import ROUTE_SCORECARD_SQL, SCORECARD_KEYS, scorecard_aggregates
from contrail.session import ensure_checkpoint_dir
from contrail.sources.tables import committed_versions, read_versions, write_versioned

COUNTS = [
    "flights", "cancelled_flights", "diverted_flights", "late_arrivals", "late_departures", "early_arrivals", "early_departures", "on_time_flights",
]
COUNTED = [*SCORECARD_KEYS, "cancelled", "diverted", "departure_delay", "arrival_delay"]
SEEN = ["loaded_at", "revision_id"]
# A run that finds this many runs since the last whole scorecard stores a whole one again.
FOLD_AFTER = 20


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SCORECARD_KEYS).agg(F.count(F.lit(1)).alias("flights"), *scorecard_aggregates())


def _sum(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SCORECARD_KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])


def _negative(counts: DataFrame) -> DataFrame:
    return counts.select(*SCORECARD_KEYS, *[(-F.col(c)).alias(c) for c in COUNTS])


def start_scorecard(spark: SparkSession, flights: DataFrame, root: str) -> None:
    """Store the scorecard of flights, taken once per id, below root, before any correction."""
    nothing = "op string, loaded_at timestamp, revision_id long"
    seen = flights.select("id", *COUNTED).limit(0).join(spark.createDataFrame([], f"id long, {nothing}"), "id")
    write_versioned(spark, root, {"scorecard": _counts(one_per_key(flights.select("id", *COUNTED), "id")), "revisions": seen})


def _seen(spark: SparkSession, root: str, versions: list[str]) -> DataFrame:
    """The revision each corrected flight is counted with."""
    rows = read_versions(spark, root, "revisions", versions)
    return latest_per_key(rows, "id", F.struct("op", *SEEN, *COUNTED), F.struct(*SEEN), "last")


def correct_scorecard(spark: SparkSession, flights: DataFrame, revisions: DataFrame, root: str, fold_after: int = FOLD_AFTER) -> bool:
    """Bring the scorecard below root up to date with some revisions; False if they change nothing.

    flights is the table that the scorecard started with. It is read for flights that are corrected for the
    first time only, within the range of their ids.
    """
    ensure_checkpoint_dir(spark)
    versions = committed_versions(spark, root, "scorecard")
    if not versions:
        raise FileNotFoundError(f"no scorecard below {root}; start one first")
    news = last_revisions(revisions).select("id", F.struct("op", *SEEN, *COUNTED).alias("new"))
    order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in SEEN])
    fresh = news.join(_seen(spark, root, versions), "id", "left").where(F.col("last").isNull() | (order("new") > order("last"))).checkpoint()
    bounds = fresh.agg(F.count(F.lit(1)).alias("n"), *[f(F.when(F.col("last").isNull(), F.col("id"))).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]).first()
    if not bounds["n"]:
        return False
    counted = lambda side: fresh.where(F.col(f"{side}.op") != "D").select(f"{side}.*")
    changes = _counts(counted("new")).unionByName(_negative(_counts(counted("last"))))
    if bounds["low"] is not None:
        first_time = flights.where(F.col("id").between(bounds["low"], bounds["high"])).join(fresh.where(F.col("last").isNull()).select("id"), "id", "left_semi")
        changes = changes.unionByName(_negative(_counts(one_per_key(first_time.select("id", *COUNTED), "id"))))
    changed = _sum(changes).where(" or ".join(f"{c} <> 0" for c in COUNTS))
    seen = fresh.select("id", "new.*")
    if len(versions) < fold_after:
        write_versioned(spark, root, {"changes": changed, "revisions": seen})
    else:
        older = read_versions(spark, root, "revisions", versions).select(*seen.columns)
        seen = latest_per_key(older.unionByName(seen), "id", F.struct("op", *SEEN, *COUNTED), F.struct(*SEEN), "last").select("id", "last.*")
        write_versioned(spark, root, {"scorecard": _sum(_stored(spark, root, versions).unionByName(changed)).where("flights > 0"), "revisions": seen})
    return True


def _stored(spark: SparkSession, root: str, versions: list[str]) -> DataFrame:
    counts = read_versions(spark, root, "scorecard", versions[:1])
    if versions[1:]:
        counts = counts.unionByName(read_versions(spark, root, "changes", versions[1:]))
    return counts.select(*SCORECARD_KEYS, *COUNTS)


def read_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The seven dashboard counts of every carrier, route, month and day that still has a flight."""
    return _sum(_stored(spark, root, committed_versions(spark, root, "scorecard"))).where("flights > 0").drop("flights")


SCORECARD_AFTER_CORRECTIONS_SQL = f"WITH corrected AS ({UPSERT_FLIGHT_REVISIONS_SQL}) " + ROUTE_SCORECARD_SQL.replace("FROM flights", "FROM corrected")
