"""Jobs over raw on-time text lines: typed parse, per-carrier and per-weekday means,
haul statistics, parse-error counts and a quarantine of unusable lines.

Kept records are the lines that are not headers and have at least 24 fields
(see contrail.sources.lines). Fields are read by position from the raw text,
so a value that is not a strict integer is never silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.labels import carrier_name, haul_class
from contrail.functions.parse import is_decimal_text, is_strict_int, parse_decimal, parse_int
from contrail.schema import ON_TIME_NAMES, STRING_POSITIONS, TAXI_OUT_POSITION
from contrail.sources.lines import MIN_FIELDS, field, kept_records, parse_flight_lines, split_fields

# Positions read by the batch jobs.
CARRIER, WEEKDAY, DEPARTURE_DELAY, TAXI_OUT, DISTANCE = 4, 3, 11, 12, 17


def _f(pos: int) -> Column:
    return field(F.col("fields"), pos)


def read_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed flight rows from raw lines: headers and short records dropped, repeats kept."""
    return parse_flight_lines(lines)


def airline_departure_delay(lines: DataFrame, airlines: DataFrame | None = None) -> DataFrame:
    """Mean departure delay per carrier text, labelled from the built-in carrier names.

    Records whose departure delay is empty or not a strict integer are
    skipped, so a carrier without a valid value has no row. Ordered by code.
    Given an airlines dimension, its names take precedence over the built-in
    ones; a code in neither is its own name.
    """
    valid = kept_records(lines).where(is_strict_int(_f(DEPARTURE_DELAY)))
    means = valid.groupBy(_f(CARRIER).alias("airline")).agg(
        F.avg(parse_int(_f(DEPARTURE_DELAY))).alias("avg_departure_delay")
    )
    if airlines is None:
        name = carrier_name("airline")
    else:
        names = airlines.select(F.col("iata_code"), F.col("airline").alias("_dim_name"))
        means = means.join(names, means["airline"] == names["iata_code"], "left")
        name = F.coalesce(F.col("_dim_name"), carrier_name("airline"))
    return means.select("airline", name.alias("airline_name"), "avg_departure_delay").orderBy("airline")


def _weekday_records(lines: DataFrame) -> DataFrame:
    return kept_records(lines).where(is_strict_int(_f(WEEKDAY)) & is_decimal_text(_f(TAXI_OUT)))


def weekday_delay(lines: DataFrame) -> DataFrame:
    """Mean of field 12 (taxi-out minutes) per day of week, over records where both parse."""
    return (
        _weekday_records(lines)
        .groupBy(parse_int(_f(WEEKDAY)).alias("day_of_week"))
        .agg(F.avg(parse_decimal(_f(TAXI_OUT))).alias("avg_delay"))
        .orderBy("day_of_week")
    )


def weekday_totals(lines: DataFrame) -> DataFrame:
    """Per day of week: the sum of field 12 truncated toward zero, and the records summed."""
    return (
        _weekday_records(lines)
        .groupBy(parse_int(_f(WEEKDAY)).alias("day_of_week"))
        .agg(
            F.sum(parse_decimal(_f(TAXI_OUT)).cast("long")).alias("total_delay"),
            F.count(F.lit(1)).alias("total_flights"),
        )
    )


def haul_statistics(lines: DataFrame, short_below: int = 500, long_above: int = 1500) -> DataFrame:
    """Flight count and distance totals per haul class from raw lines.

    A record needs a strict-integer distance. total_distance sums the positive
    distances, max_distance is floored at 0, and avg_distance divides that sum
    by every record of the class. Cancelled flights count.
    """
    d = parse_int(_f(DISTANCE))
    return (
        kept_records(lines)
        .where(d.isNotNull())
        .groupBy(haul_class(d, short_below, long_above).alias("haul"))
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("long").alias("total_distance"),
            F.greatest(F.max(d), F.lit(0)).cast("long").alias("max_distance"),
        )
        .withColumn("avg_distance", F.col("total_distance") / F.col("total_flights"))
    )


def count_checks(lines: DataFrame) -> DataFrame:
    """Records per (check_name, airline, raw_value), one row for every check that kept records fail.

    'bad_delay': a non-empty field 11 that is not a strict integer, also counted
    per carrier and raw value as 'bad_delay_value'; 'invalid_weekday_record':
    field 3 not a strict integer or field 12 not a decimal number, empty
    counting as invalid. Records are first counted by their faults, so that only
    these few counts are listed by check.
    """
    delay = _f(DEPARTURE_DELAY)
    bad_delay = delay.isNotNull() & (delay != "") & ~is_strict_int(delay)
    bad_weekday = ~is_strict_int(_f(WEEKDAY)) | ~is_decimal_text(_f(TAXI_OUT))
    faults = kept_records(lines).select(
        bad_delay.alias("bad_delay"),
        bad_weekday.alias("bad_weekday"),
        F.when(bad_delay, _f(CARRIER)).alias("airline"),
        F.when(bad_delay, delay).alias("raw_value"),
    )
    counted = faults.groupBy(*faults.columns).agg(F.count(F.lit(1)).alias("records"))
    null = F.lit(None).cast("string")

    def check(name: str, airline: Column, raw: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), airline.alias("airline"), raw.alias("raw_value"))

    failed = F.filter(
        F.array(
            F.when(F.col("bad_delay"), check("bad_delay", null, null)),
            F.when(F.col("bad_delay"), check("bad_delay_value", F.col("airline"), F.col("raw_value"))),
            F.when(F.col("bad_weekday"), check("invalid_weekday_record", null, null)),
        ),
        lambda c: c.isNotNull(),
    )
    by_check = counted.select(F.explode(failed).alias("c"), "records").select("c.*", "records")
    return by_check.groupBy("check_name", "airline", "raw_value").agg(F.sum("records").alias("records"))


def parse_error_report(lines: DataFrame) -> DataFrame:
    """Counts of kept records whose departure delay, weekday or field 12 fail to parse.

    The checks are those of count_checks. The two totals are always present, 0 when
    nothing fails; bad_delay_value rows appear for the pairs seen.
    """
    return with_zero_totals(count_checks(lines))


def with_zero_totals(counted: DataFrame) -> DataFrame:
    """Add the two total checks with 0 when no record failed them."""
    spark = counted.sparkSession
    zeros = spark.createDataFrame(
        [("bad_delay", None, None, 0), ("invalid_weekday_record", None, None, 0)],
        "check_name string, airline string, raw_value string, records bigint",
    )
    return (
        counted.unionByName(zeros)
        .groupBy("check_name", "airline", "raw_value")
        .agg(F.sum("records").cast("long").alias("records"))
    )


NUMERIC_POSITIONS = [p for p in range(len(ON_TIME_NAMES)) if p not in STRING_POSITIONS and p != TAXI_OUT_POSITION]


def _bad_fields(fields: Column) -> Column:
    """True when a non-empty numeric field fails its parse; one pass over the array."""

    def bad(value: Column, pos: Column) -> Column:
        filled = value.isNotNull() & (value != "")
        return (
            F.when(pos == TAXI_OUT_POSITION, filled & ~is_decimal_text(value))
            .when(pos.isin(NUMERIC_POSITIONS), filled & ~is_strict_int(value))
            .otherwise(F.lit(False))
        )

    return F.array_contains(F.transform(fields, bad), True)


def line_status(line: Column, fields: Column) -> Column:
    """'header', 'short', 'bad_value' or 'ok' for a raw line and its split fields; the first rule wins."""
    return (
        F.when(F.upper(line).startswith("YEAR,"), F.lit("header"))
        .when(F.size(fields) < MIN_FIELDS, F.lit("short"))
        .when(_bad_fields(fields), F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )


def classify_flight_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its status."""
    split = lines.withColumn("_fields", split_fields(F.col("line")))
    return split.withColumn("reason", line_status(F.col("line"), F.col("_fields"))).drop("_fields")


def quarantine_flight_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not usable, each with the reason: header, short or bad_value."""
    return classify_flight_lines(lines).where(F.col("reason") != "ok").select(
        "file_name", "line_number", "line", "reason"
    )


def split_flight_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed ok rows, quarantined lines); every input line lands in exactly one of them."""
    classified = classify_flight_lines(lines)
    ok = parse_flight_lines(classified.where(F.col("reason") == "ok").select("file_name", "line_number", "line"))
    bad = classified.where(F.col("reason") != "ok").select("file_name", "line_number", "line", "reason")
    return ok, bad


# SQL (DuckDB) stating what the raw-line jobs return, over the view flight_lines. Lists are 1-based there.
KEPT_LINES_SQL = """
WITH split AS (
  SELECT file_name, line_number, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM flight_lines WHERE NOT starts_with(line, 'YEAR')
), kept AS (SELECT * FROM split WHERE len(f) >= 24)
"""
_INT = "'[+-]?[0-9]+'"
_DEC = "'[+-]?[0-9]+(\\.[0-9]*)?'"


def _sql_col(pos: int, name: str, dtype) -> str:
    v = f"f[{pos + 1}]"
    if pos == TAXI_OUT_POSITION:
        return f"CASE WHEN regexp_full_match({v}, {_DEC}) THEN TRY_CAST({v} AS DOUBLE) END AS {name}"
    if pos in STRING_POSITIONS:
        return f"CASE WHEN {v} <> '' THEN {v} END AS {name}"
    return f"CASE WHEN regexp_full_match({v}, {_INT}) THEN TRY_CAST({v} AS INTEGER) END AS {name}"


def _read_lines_sql() -> str:
    from contrail.schema import ON_TIME_COLUMNS

    cols = ",\n  ".join(_sql_col(p, n, t) for p, (n, t) in enumerate(ON_TIME_COLUMNS))
    return KEPT_LINES_SQL + f"SELECT file_name, line_number, f AS fields,\n  {cols}\nFROM kept"


READ_FLIGHT_LINES_SQL = _read_lines_sql()


def _carrier_case() -> str:
    from contrail.schema import CARRIER_NAMES

    whens = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in CARRIER_NAMES)
    return f"CASE f[5] {whens} ELSE f[5] END"


AIRLINE_DEPARTURE_DELAY_SQL = KEPT_LINES_SQL + f"""
SELECT f[5] AS airline, {_carrier_case()} AS airline_name, avg(TRY_CAST(f[12] AS INTEGER)) AS avg_departure_delay
FROM kept WHERE regexp_full_match(f[12], {_INT}) GROUP BY f[5] ORDER BY 1
"""

WEEKDAY_DELAY_SQL = KEPT_LINES_SQL + f"""
SELECT TRY_CAST(f[4] AS INTEGER) AS day_of_week, avg(TRY_CAST(f[13] AS DOUBLE)) AS avg_delay
FROM kept WHERE regexp_full_match(f[4], {_INT}) AND regexp_full_match(f[13], {_DEC})
GROUP BY 1 ORDER BY 1
"""

WEEKDAY_TOTALS_SQL = KEPT_LINES_SQL + f"""
SELECT TRY_CAST(f[4] AS INTEGER) AS day_of_week, CAST(sum(CAST(trunc(TRY_CAST(f[13] AS DOUBLE)) AS BIGINT)) AS BIGINT) AS total_delay,
       count(*) AS total_flights
FROM kept WHERE regexp_full_match(f[4], {_INT}) AND regexp_full_match(f[13], {_DEC})
GROUP BY 1
"""

HAUL_STATISTICS_SQL = KEPT_LINES_SQL + f"""
, d AS (SELECT TRY_CAST(f[18] AS INTEGER) AS d FROM kept WHERE regexp_full_match(f[18], {_INT}))
SELECT CASE WHEN d < 500 THEN 'Short Haul' WHEN d > 1500 THEN 'Long Haul' ELSE 'Medium Haul' END AS haul,
       count(*) AS total_flights, CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS total_distance,
       CAST(greatest(max(d), 0) AS BIGINT) AS max_distance,
       coalesce(sum(d) FILTER (WHERE d > 0), 0) / count(*) AS avg_distance
FROM d WHERE d IS NOT NULL GROUP BY 1
"""

PARSE_ERROR_REPORT_SQL = KEPT_LINES_SQL + f"""
, flags AS (
  SELECT f[5] AS airline, f[12] AS raw,
         (f[12] IS NOT NULL AND f[12] <> '' AND NOT regexp_full_match(f[12], {_INT})) AS bad_delay,
         (NOT coalesce(regexp_full_match(f[4], {_INT}), false) OR NOT coalesce(regexp_full_match(f[13], {_DEC}), false)) AS bad_weekday
  FROM kept)
SELECT 'bad_delay' AS check_name, NULL AS airline, NULL AS raw_value, count(*) FILTER (WHERE bad_delay) AS records FROM flags
UNION ALL
SELECT 'invalid_weekday_record', NULL, NULL, count(*) FILTER (WHERE bad_weekday) FROM flags
UNION ALL
SELECT 'bad_delay_value', airline, raw, count(*) FROM flags WHERE bad_delay GROUP BY airline, raw
"""


def _quarantine_sql() -> str:
    def ne(p: int) -> str:
        return f"(f[{p + 1}] IS NOT NULL AND f[{p + 1}] <> '')"

    bad = [f"({ne(TAXI_OUT_POSITION)} AND NOT regexp_full_match(f[{TAXI_OUT_POSITION + 1}], {_DEC}))"]
    bad += [f"({ne(p)} AND NOT regexp_full_match(f[{p + 1}], {_INT}))" for p in NUMERIC_POSITIONS]
    return f"""
WITH s AS (SELECT file_name, line_number, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM flight_lines),
r AS (SELECT file_name, line_number, line,
  CASE WHEN starts_with(upper(line), 'YEAR,') THEN 'header'
       WHEN len(f) < 24 THEN 'short'
       WHEN {' OR '.join(bad)} THEN 'bad_value' ELSE 'ok' END AS reason FROM s)
SELECT * FROM r WHERE reason <> 'ok'
"""


QUARANTINE_FLIGHT_LINES_SQL = _quarantine_sql()


def write_line_split(spark, lines: DataFrame, root: str) -> str:
    """Write the typed ok rows ('flights') and the quarantined lines ('quarantine') as one committed version."""
    from contrail.sources.tables import write_versioned

    ok, bad = split_flight_lines(lines)
    return write_versioned(spark, root, {"flights": ok, "quarantine": bad})
