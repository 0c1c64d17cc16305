"""Load delivered raw on-time files into the stored flights table.

The stored table is a committed version with the part 'flights', and each load adds a version with what
it loaded and what it rejected. The table itself is never rewritten. It is read for flights like the new ones only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.raw_lines import QUARANTINE_FLIGHT_LINES_SQL, READ_FLIGHT_LINES_SQL, classify_flight_lines
from contrail.schema import ON_TIME_NAMES
from contrail.session import ensure_checkpoint_dir
from contrail.sources.lines import parse_flight_lines
from contrail.sources.tables import committed_versions, read_versioned, read_versions, write_versioned

# What every flight has.
REQUIRED = (
    "year", "month", "day", "day_of_week", "airline", "flight_number", "origin_airport", "destination_airport", "scheduled_departure", "scheduled_arrival",
    "diverted", "cancelled",
)


def stored_flights(spark: SparkSession, root: str) -> DataFrame:
    """The flights table below root with everything loaded so far."""
    versions = committed_versions(spark, root, since="flights")
    flights = read_versioned(spark, root, "flights", versions[0])
    return flights.unionByName(read_versions(spark, root, "loaded", versions[1:]).select(*flights.columns)) if versions[1:] else flights


def load_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load (file_name, line_number, line) into the table below root: (file_name, lines, headers, rejected, repeated, loaded).

    A line is rejected if it is too short, holds a bad value or lacks one that every flight has; it is stored with its reason.
    It is repeated if all its values equal those of a stored flight or of a line before it, by file_name and line_number,
    so loading the same files again loads nothing. Loaded flights get new ids above the stored ones.
    """
    ensure_checkpoint_dir(spark)
    stored = stored_flights(spark, root)
    carrier = F.upper(F.btrim("airline"))
    classified = classify_flight_lines(lines)
    typed = parse_flight_lines(classified.where("reason = 'ok'").select("file_name", "line_number", "line")).drop("fields").withColumns(
        {"taxi_out": F.col("taxi_out").cast("int"), "airline": F.when(carrier != "", carrier)}
    )
    whole = F.forall(F.array(*[F.col(c).isNotNull() for c in REQUIRED]), lambda known: known)
    print_of = F.xxhash64(*ON_TIME_NAMES)
    flights = typed.withColumns({"whole": whole, "print": print_of}).checkpoint()

    # Equal flights have equal prints, and the values settle the rest. Nulls are equal here, as in any grouping.
    alike = stored.select(*ON_TIME_NAMES, print_of.alias("print")).join(flights.where("whole").select("print").distinct(), "print", "left_semi")
    both = flights.where("whole").select(*ON_TIME_NAMES, F.struct("file_name", "line_number").alias("place")).unionByName(
        alike.select(*ON_TIME_NAMES, F.lit(None).cast("struct<file_name:string,line_number:bigint>").alias("place"))
    )
    first = both.groupBy(*ON_TIME_NAMES).agg(F.min("place").alias("place"), F.bool_or(F.col("place").isNull()).alias("known")).where(~F.col("known"))

    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), F.max("line_number").alias("last")).checkpoint()
    before = F.coalesce(F.sum("last").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = first.select("place.*", *ON_TIME_NAMES).join(files.select("file_name", before.alias("before")), "file_name")
    loaded = numbered.select((F.lit(start) + F.col("before") + F.col("line_number")).alias("id"), *ON_TIME_NAMES, "file_name", "line_number")
    lacking = lines.join(flights.where(~F.col("whole")).select("file_name", "line_number"), ["file_name", "line_number"]).withColumn("reason", F.lit("missing_value"))
    refused = classified.where(~F.col("reason").isin("ok", "header")).select(*lacking.columns).unionByName(lacking)
    version = write_versioned(spark, root, {"loaded": loaded, "rejected": refused})

    per_file = lambda rows, name: rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(name))
    counts = files.join(per_file(classified.where("reason = 'header'"), "headers"), "file_name", "left")
    for part in ("rejected", "loaded"):
        counts = counts.join(per_file(read_versioned(spark, root, part, version), part), "file_name", "left")
    counts = counts.fillna(0, ["headers", "rejected", "loaded"])
    repeated = F.col("lines") - F.col("headers") - F.col("rejected") - F.col("loaded")
    return counts.select("file_name", "lines", "headers", "rejected", repeated.alias("repeated"), "loaded")


_NAMES = ", ".join(ON_TIME_NAMES)
LOAD_FLIGHT_FILES_SQL = f"""
WITH bad AS ({QUARANTINE_FLIGHT_LINES_SQL}), read AS ({READ_FLIGHT_LINES_SQL}),
typed AS (SELECT * EXCLUDE (fields) REPLACE (CAST(trunc(taxi_out) AS INTEGER) AS taxi_out, nullif(upper(trim(airline)), '') AS airline)
  FROM read ANTI JOIN bad USING (file_name, line_number)),
whole AS (SELECT * FROM typed WHERE {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {_NAMES} ORDER BY file_name, line_number) AS n FROM whole),
loaded AS (SELECT r.file_name, count(*) AS loaded FROM ranked r
  WHERE n = 1 AND NOT EXISTS (SELECT 1 FROM flights f WHERE {" AND ".join(f"f.{c} IS NOT DISTINCT FROM r.{c}" for c in ON_TIME_NAMES)}) GROUP BY 1),
a AS (SELECT file_name, count(*) AS lines FROM flight_lines GROUP BY 1),
h AS (SELECT file_name, count(*) AS headers FROM bad WHERE reason = 'header' GROUP BY 1),
w AS (SELECT file_name, count(*) AS usable FROM whole GROUP BY 1)
SELECT file_name, lines, coalesce(headers, 0) AS headers, lines - coalesce(headers, 0) - coalesce(usable, 0) AS rejected,
  coalesce(usable, 0) - coalesce(loaded, 0) AS repeated, coalesce(loaded, 0) AS loaded
FROM a LEFT JOIN h USING (file_name) LEFT JOIN w USING (file_name) LEFT JOIN loaded USING (file_name)
"""
