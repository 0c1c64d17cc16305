"""Data quality of the star: repeated rows, rule checks with quarantine, orphan keys, airport problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.clock import clock_minutes, hhmm_is_valid
from contrail.operators.latest import one_per_key
from contrail.operators.nearest_keys import nearest_keys
from contrail.plans.raw_lines import KEPT_LINES_SQL, read_flight_lines
from contrail.schema import HHMM_COLUMNS, ON_TIME_NAMES


def dedupe_flights(flights: DataFrame) -> DataFrame:
    """The flights table with repeated copies removed: one row per id, all columns unchanged."""
    return one_per_key(flights, "id")


DEDUPE_FLIGHTS_SQL = "SELECT DISTINCT * FROM flights"


def dedupe_table_in_place(spark: SparkSession, table_root: str) -> str:
    """Replace the stored flights table by its deduplicated rows, as a new committed version."""
    from contrail.sources.tables import read_versioned, write_versioned

    return write_versioned(spark, table_root, {"flights": dedupe_flights(read_versioned(spark, table_root, "flights"))})


FLIGHT_RULES = [
    "unknown_airline",
    "unknown_airport",
    "bad_clock",
    "delay_mismatch",
    "reason_mismatch",
    "missing_distance",
    "repeated_row",
]


def _rule_flags(known_airline: Column, known_origin: Column, known_dest: Column) -> dict[str, Column]:
    bad_clock = F.lit(False)
    for c in HHMM_COLUMNS:
        bad_clock = bad_clock | (F.col(c).isNotNull() & ~hhmm_is_valid(c))
    dep, sched, delay = F.col("departure_time"), F.col("scheduled_departure"), F.col("departure_delay")
    mismatch = (
        dep.isNotNull()
        & sched.isNotNull()
        & delay.isNotNull()
        & (F.pmod(clock_minutes(dep) - clock_minutes(sched) - delay, F.lit(1440)) != 0)
    )
    reason = F.col("cancellation_reason")
    return {
        "unknown_airline": ~known_airline,
        "unknown_airport": ~(known_origin & known_dest),
        "bad_clock": bad_clock,
        "delay_mismatch": mismatch,
        "reason_mismatch": ((F.col("cancelled") == 1) & reason.isNull()) | ((F.col("cancelled") == 0) & reason.isNotNull()),
        "missing_distance": F.col("distance").isNull(),
    }


def _with_flags(rows: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Rows with one boolean column for each row rule, true where the row breaks it."""
    codes = airlines.select(F.col("iata_code").alias("_airline_code"))
    o = airports.select(F.col("airport_code").alias("_origin_code"))
    d = airports.select(F.col("airport_code").alias("_dest_code"))
    joined = (
        rows.join(codes, F.col("airline") == F.col("_airline_code"), "left")
        .join(o, F.col("origin_airport") == F.col("_origin_code"), "left")
        .join(d, F.col("destination_airport") == F.col("_dest_code"), "left")
    )
    flags = _rule_flags(
        F.col("_airline_code").isNotNull(), F.col("_origin_code").isNotNull(), F.col("_dest_code").isNotNull()
    )
    return joined.select(*rows.columns, *[F.coalesce(broken, F.lit(False)).alias(name) for name, broken in flags.items()])


ROW_RULES = [rule for rule in FLIGHT_RULES if rule != "repeated_row"]


def flagged_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per id with its copy count `n` and the list `failed` of row rules it breaks.

    Rows sharing an id are copies, so they are counted rather than kept:
    grouping by every column is grouping by id, runs as a hash aggregate
    combined map-side, and a heavily repeated id costs one row.
    """
    per_id = flights.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("n"))
    failed = F.array_compact(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in ROW_RULES]))
    return _with_flags(per_id, airlines, airports).select(*per_id.columns, failed.alias("failed"))


def validate_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Rows failing each rule, one row per rule; repeated copies count for the row rules.

    Every row is checked where it is read; only ids with their sums are shuffled, to count the copies.
    """
    per_id = _with_flags(flights, airlines, airports).groupBy("id").agg(
        (F.count(F.lit(1)) - 1).alias("repeated_row"), *[F.count_if(F.col(rule)).alias(rule) for rule in ROW_RULES]
    )
    sums = per_id.agg(*[F.coalesce(F.sum(rule), F.lit(0)).cast("long").alias(rule) for rule in FLIGHT_RULES])
    return sums.unpivot([], FLIGHT_RULES, "rule", "failed_rows")


def split_validated(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with `failed_rules`); every input row lands in one of them.

    Copies of an id are reproduced from its count; the first copy carries the
    row's own failures, later copies add 'repeated_row'.
    """
    flagged = flagged_flights(flights, airlines, airports)
    copies = flagged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    rules = F.when(F.col("copy") > 1, F.array_append("failed", F.lit("repeated_row"))).otherwise(F.col("failed"))
    rows = copies.withColumn("failed_rules", rules)
    clean = rows.where(F.size("failed_rules") == 0).select(*flights.columns)
    quarantine = rows.where(F.size("failed_rules") > 0).select(*flights.columns, "failed_rules")
    return clean, quarantine


def write_validated(
    spark: SparkSession, flights: DataFrame, airlines: DataFrame, airports: DataFrame, root: str
) -> str:
    """Write the clean table and the quarantine as one committed version below root."""
    from contrail.sources.tables import write_versioned

    clean, quarantine = split_validated(flights, airlines, airports)
    return write_versioned(spark, root, {"clean": clean, "quarantine": quarantine})


def _validate_sql() -> str:
    clock = " OR ".join(f"({c} IS NOT NULL AND NOT ({c} >= 0 AND {c} <= 2400 AND {c} % 100 <= 59))" for c in HHMM_COLUMNS)

    def cm(c: str) -> str:
        return f"((({c} // 100) * 60 + {c} % 100) % 1440)"

    mismatch = (
        "(departure_time IS NOT NULL AND scheduled_departure IS NOT NULL AND departure_delay IS NOT NULL AND "
        f"(({cm('departure_time')} - {cm('scheduled_departure')} - departure_delay) % 1440 + 1440) % 1440 <> 0)"
    )
    return f"""
WITH f AS (SELECT *, airline NOT IN (SELECT iata_code FROM airlines) AS ua,
  (origin_airport NOT IN (SELECT airport_code FROM airports) OR destination_airport NOT IN (SELECT airport_code FROM airports)) AS up
  FROM flights)
SELECT 'unknown_airline' AS rule, count(*) FILTER (WHERE ua) AS failed_rows FROM f
UNION ALL SELECT 'unknown_airport', count(*) FILTER (WHERE up) FROM f
UNION ALL SELECT 'bad_clock', count(*) FILTER (WHERE {clock}) FROM f
UNION ALL SELECT 'delay_mismatch', count(*) FILTER (WHERE {mismatch}) FROM f
UNION ALL SELECT 'reason_mismatch', count(*) FILTER (WHERE (cancelled = 1 AND cancellation_reason IS NULL) OR (cancelled = 0 AND cancellation_reason IS NOT NULL)) FROM f
UNION ALL SELECT 'missing_distance', count(*) FILTER (WHERE distance IS NULL) FROM f
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT id) FROM f
"""


VALIDATE_FLIGHTS_SQL = _validate_sql()

# Fact columns and the dimension key each one refers to.
RELATIONS = [
    ("airline", "airlines", "iata_code"),
    ("origin_airport", "airports", "airport_code"),
    ("destination_airport", "airports", "airport_code"),
    ("cancellation_reason", "cancellation", "cancellation_reason"),
]


def orphan_keys_report(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame, cancellation: DataFrame
) -> DataFrame:
    """Fact codes missing from their dimension ('missing', with row counts) and unused dimension keys.

    The fact is scanned once: every row emits its four (relation, value) pairs,
    counted map-side. The counts then meet the union of dimension keys in one
    full outer join, so a missing value is on the fact side only and an unused
    key on the dimension side only.
    """
    dims = {"airlines": airlines, "airports": airports, "cancellation": cancellation}
    pairs = F.array(*[F.struct(F.lit(rel).alias("relation"), F.col(rel).alias("value")) for rel, _, _ in RELATIONS])
    used = (
        flights.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .where(F.col("value").isNotNull())
        .groupBy("relation", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = None
    for rel, dim, key in RELATIONS:
        part = dims[dim].select(F.lit(rel).alias("relation"), F.col(key).alias("value"), F.lit(True).alias("known"))
        keys = part if keys is None else keys.unionByName(part)
    joined = used.join(keys, ["relation", "value"], "full")
    kind = F.when(F.col("known").isNull(), F.lit("missing")).when(F.col("n").isNull(), F.lit("unused"))
    return joined.select(
        "relation", kind.alias("kind"), "value", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("flights")
    ).where(F.col("kind").isNotNull())


def _orphan_sql() -> str:
    parts = []
    for rel, dim, key in RELATIONS:
        parts.append(
            f"SELECT '{rel}' AS relation, 'missing' AS kind, {rel} AS value, count(*) AS flights FROM flights "
            f"WHERE {rel} IS NOT NULL AND {rel} NOT IN (SELECT {key} FROM {dim}) GROUP BY {rel}"
        )
        parts.append(
            f"SELECT '{rel}', 'unused', {key}, 0 FROM {dim} WHERE {key} NOT IN "
            f"(SELECT {rel} FROM flights WHERE {rel} IS NOT NULL)"
        )
    return " UNION ALL ".join(parts)


ORPHAN_KEYS_REPORT_SQL = _orphan_sql()


def suggested_key_repairs(
    flights: DataFrame, lines: DataFrame, airlines: DataFrame, airports: DataFrame, cancellation: DataFrame
) -> DataFrame:
    """For every code in flights or raw lines that its dimension lacks, the most similar key there.

    One row per table, relation and code, with the number of rows it concerns. The suggestion is null where no key has
    30% of the character pairs in common; equally_near above 1 says that other keys are as close.
    """
    dims = (airlines, airports, cancellation)
    sources = {"flights": flights, "flight_lines": read_flight_lines(lines)}
    missing = None
    for table, rows in sources.items():
        part = orphan_keys_report(rows, *dims).where(F.col("kind") == "missing").select(F.lit(table).alias("table_name"), "relation", "value", "flights")
        missing = part if missing is None else missing.unionByName(part)
    keys = None
    for rel, dim, key in RELATIONS:
        part = dict(zip(("airlines", "airports", "cancellation"), dims))[dim].select(F.lit(rel).alias("group"), F.col(key).alias("key"))
        keys = part if keys is None else keys.unionByName(part)
    nearest = nearest_keys(missing.select("relation", "value"), keys).withColumnRenamed("group", "relation")
    return missing.join(nearest, ["relation", "value"], "left").select(
        "table_name", "relation", "value", "flights", F.col("key").alias("suggestion"), "similarity", "equally_near"
    )


def _repairs_sql() -> str:
    """The same by comparing every missing code with every key of its dimension."""
    missing, keys = [], []
    for rel, dim, key in RELATIONS:
        raw = f"nullif(f[{ON_TIME_NAMES.index(rel) + 1}], '')"
        for table, source, value in (("flights", "flights", rel), ("flight_lines", "kept", raw)):
            missing.append(
                f"SELECT '{table}' AS table_name, '{rel}' AS relation, {value} AS value, count(*) AS flights FROM {source} "
                f"WHERE {value} IS NOT NULL AND {value} NOT IN (SELECT {key} FROM {dim}) GROUP BY {value}"
            )
        keys.append(f"SELECT DISTINCT '{rel}' AS relation, {key} AS key FROM {dim} WHERE {key} IS NOT NULL")

    def plain(text: str) -> str:
        return f"trim(regexp_replace(upper({text}), '\\s+', ' ', 'g'))"

    def pairs(text: str) -> str:
        return f"list_distinct(list_transform(range(1, length({plain(text)}) + 2), lambda i: substr(' ' || {plain(text)} || ' ', i, 2)))"

    return KEPT_LINES_SQL + f"""
, missing AS ({" UNION ALL ".join(missing)}), keys AS ({" UNION ALL ".join(keys)}),
compared AS (SELECT table_name, relation, value, key, levenshtein({plain("value")}, {plain("key")}) AS edits,
    len(list_intersect({pairs("value")}, {pairs("key")})) AS shared, len({pairs("value")}) + len({pairs("key")}) AS sizes
  FROM missing JOIN keys USING (relation)),
best AS (SELECT table_name, relation, value, key, shared / (sizes - shared) AS similarity,
    count(*) OVER (PARTITION BY table_name, relation, value, shared / (sizes - shared), edits) AS equally_near
  FROM compared WHERE shared * 100 >= (sizes - shared) * 30
  QUALIFY row_number() OVER (PARTITION BY table_name, relation, value ORDER BY shared / (sizes - shared) DESC, edits, key) = 1)
SELECT table_name, relation, value, flights, key, similarity, equally_near FROM missing LEFT JOIN best USING (table_name, relation, value)
"""


SUGGESTED_KEY_REPAIRS_SQL = _repairs_sql()

UNTRIMMED = r"^\s|\s$"


def validate_airports(airports: DataFrame) -> DataFrame:
    """One row per (airport_code, issue) found in the airport dimension."""
    lat, lon = F.col("latitude"), F.col("longitude")
    untrimmed = F.lit(False)
    for c in ("airport", "city", "state", "country"):
        untrimmed = untrimmed | F.coalesce(F.col(c).rlike(UNTRIMMED), F.lit(False))
    located = airports.where(F.col("airport").isNotNull() & lat.isNotNull() & lon.isNotNull())
    shared = (
        located.groupBy("airport", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("codes"))
        .where(F.col("codes") > 1)
        .drop("codes")
    )
    shared_codes = located.join(shared, ["airport", "latitude", "longitude"], "left_semi").select(
        "airport_code", F.lit("shared_location").alias("issue")
    )
    checks = F.array(
        F.when(lat.isNull() | lon.isNull(), F.lit("missing_coordinates")),
        F.when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("coordinates_out_of_range")),
        F.when(F.col("state").isNull(), F.lit("missing_state")),
        F.when(untrimmed, F.lit("untrimmed_text")),
    )
    row_issues = airports.select("airport_code", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("issue"))
    return row_issues.unionByName(shared_codes)


VALIDATE_AIRPORTS_SQL = r"""
SELECT airport_code, 'missing_coordinates' AS issue FROM airports WHERE latitude IS NULL OR longitude IS NULL
UNION ALL SELECT airport_code, 'coordinates_out_of_range' FROM airports
  WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
UNION ALL SELECT airport_code, 'missing_state' FROM airports WHERE state IS NULL
UNION ALL SELECT airport_code, 'untrimmed_text' FROM airports
  WHERE regexp_matches(airport, '^\s|\s$') OR regexp_matches(city, '^\s|\s$')
     OR coalesce(regexp_matches(state, '^\s|\s$'), false) OR regexp_matches(country, '^\s|\s$')
UNION ALL SELECT a.airport_code, 'shared_location' FROM airports a
  WHERE a.airport IS NOT NULL AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND EXISTS (
    SELECT 1 FROM airports b WHERE b.airport_code <> a.airport_code AND b.airport = a.airport
      AND b.latitude = a.latitude AND b.longitude = a.longitude)
"""
