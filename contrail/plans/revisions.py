"""The correction feed: apply revisions to flights, the state as of a load time, lateness.

For each flight id the winning revision has the greatest loaded_at, ties
broken by the greatest revision_id. A winning 'D' removes the id; a winning
'U' or 'I' replaces the row with the revision's values. Repeated revision rows
are identical, so they cannot change a maximum and need no separate pass.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.clock import flight_date
from contrail.operators.latest import latest_per_key, one_per_key
from contrail.schema import ON_TIME_NAMES

DEFAULT_AS_OF = datetime(2015, 7, 1, tzinfo=timezone.utc)


def _epoch_micros(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp() * 1_000_000)


def apply_revisions(flights: DataFrame, revisions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Flights with the correction feed applied; one row per surviving id.

    The feed is reduced to the last revision of each id. Flights it doesn't
    touch are kept as they are, so the large table is never sorted, and the
    touched ids take their values from the feed. The result does not depend on
    the order or batching of the feed. With as_of, only revisions loaded at or
    before that instant count.
    """
    if as_of is not None:
        revisions = revisions.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(_epoch_micros(as_of))))
    restated = last_revisions(revisions).where(F.col("op") != "D").select("id", *ON_TIME_NAMES)
    return untouched_flights(flights, revisions).unionByName(restated)


def last_revisions(revisions: DataFrame) -> DataFrame:
    """The revision of each id that holds: the one loaded last, ties by the greatest revision_id."""
    row = F.struct("revision_id", "op", "loaded_at", *ON_TIME_NAMES)
    return latest_per_key(revisions, "id", row, F.struct("loaded_at", "revision_id"), "w").select("id", "w.*")


def untouched_flights(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Flights without any revision, once per id."""
    touched = revisions.select("id").distinct()
    return one_per_key(flights.select("id", *ON_TIME_NAMES), "id").join(touched, "id", "left_anti")


def merge_revisions_into(spark: SparkSession, table_root: str, revisions: DataFrame) -> str:
    """Apply revisions to the stored flights table and commit the result as its new version.

    The stored table is a versioned table (contrail.sources.tables) with the
    part 'flights'. Rerunning with revisions already applied yields the same rows.
    """
    from contrail.sources.tables import read_versioned, write_versioned

    current = read_versioned(spark, table_root, "flights")
    return write_versioned(spark, table_root, {"flights": apply_revisions(current, revisions)})


def upsert_flight_revisions(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Flights after the whole correction feed: updates, inserts and deletes applied."""
    return apply_revisions(flights, revisions)


def flights_as_of(flights: DataFrame, revisions: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Flights as they stood at a load time: only revisions loaded by then count."""
    return apply_revisions(flights, revisions, as_of)


def _on_time_sql(prefix: str) -> str:
    return ", ".join(f"{prefix}.{c}" for c in ON_TIME_NAMES)


def _apply_sql(where: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT * FROM flight_revisions {where}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, revision_id DESC) AS rn FROM r) WHERE rn = 1),
b AS (SELECT DISTINCT * FROM flights)
SELECT b.id, {_on_time_sql('b')} FROM b WHERE b.id NOT IN (SELECT id FROM w)
UNION ALL
SELECT w.id, {_on_time_sql('w')} FROM w WHERE w.op <> 'D'
"""


UPSERT_FLIGHT_REVISIONS_SQL = _apply_sql("")
FLIGHTS_AS_OF_SQL = _apply_sql("WHERE loaded_at <= TIMESTAMPTZ '2015-07-01 00:00:00+00'")


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def late_revision_report(revisions: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Per flight month: corrections that arrived, those later than late_after_days, and the latest."""
    counted = (
        revisions.where(F.col("op").isin("U", "I"))
        .select("revision_id", "year", "month", "day", "loaded_at")
        .distinct()
    )
    lateness = F.datediff(utc_date(F.col("loaded_at")), flight_date())
    return (
        counted.select("year", "month", lateness.alias("lateness_days"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.count_if(F.coalesce(F.col("lateness_days") > late_after_days, F.lit(False))).alias("late_revisions"),
            F.max("lateness_days").cast("int").alias("max_lateness_days"),
        )
    )


LATE_REVISION_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM flight_revisions WHERE op IN ('U', 'I')),
l AS (SELECT year, month, date_diff('day', make_date(year, month, day), CAST(timezone('UTC', loaded_at) AS DATE)) AS d FROM r)
SELECT year, month, count(*) AS revisions, count(*) FILTER (WHERE d > 60) AS late_revisions,
       CAST(max(d) AS INTEGER) AS max_lateness_days
FROM l GROUP BY 1, 2
"""


def restate_monthly_delays(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """The monthly delay report as first reported and after all corrections, side by side per year, month and carrier.

    Each side counts a flight in the group its own date and carrier give. Counts are 0 and means null where a side lacks the group.
    """
    keys, values = ["year", "month", "airline"], ["cancelled", "departure_delay", "arrival_delay"]
    reported = one_per_key(flights.select("id", *keys, *values), "id")
    both = reported.drop("id").withColumn("corrected", F.lit(False)).unionByName(
        apply_revisions(flights, revisions).select(*keys, *values).withColumn("corrected", F.lit(True))
    )
    sides = {"reported": ~F.col("corrected"), "corrected": F.col("corrected")}
    return both.groupBy(*keys).agg(
        *[F.count_if(side).alias(f"flights_{name}") for name, side in sides.items()],
        *[F.count_if(side & (F.col("cancelled") == 1)).alias(f"cancelled_flights_{name}") for name, side in sides.items()],
        *[F.avg(F.when(side, F.col(c))).alias(f"avg_{c}_{name}") for c in ("departure_delay", "arrival_delay") for name, side in sides.items()],
    )


def _restate_sql() -> str:
    def side(name: str) -> str:
        measures = f"count(*) AS flights_{name}, count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights_{name}"
        means = ", ".join(f"avg({c}) AS avg_{c}_{name}" for c in ("departure_delay", "arrival_delay"))
        return f"{name} AS (SELECT year, month, airline, {measures}, {means} FROM {name}_flights GROUP BY ALL)"

    pair = lambda column, empty="": ", ".join(f"coalesce({column}_{n}, 0) AS {column}_{n}" if empty else f"{column}_{n}" for n in ("reported", "corrected"))
    return f"""
WITH reported_flights AS (SELECT DISTINCT * FROM flights), corrected_flights AS ({UPSERT_FLIGHT_REVISIONS_SQL}), {side("reported")}, {side("corrected")}
SELECT coalesce(r.year, c.year) AS year, coalesce(r.month, c.month) AS month, coalesce(r.airline, c.airline) AS airline,
  {pair("flights", "0")}, {pair("cancelled_flights", "0")}, {pair("avg_departure_delay")}, {pair("avg_arrival_delay")}
FROM reported r FULL JOIN corrected c
  ON r.year IS NOT DISTINCT FROM c.year AND r.month IS NOT DISTINCT FROM c.month AND r.airline IS NOT DISTINCT FROM c.airline
"""


RESTATE_MONTHLY_DELAYS_SQL = _restate_sql()
