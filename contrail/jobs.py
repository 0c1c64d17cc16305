"""Runnable jobs: each reads the star from a folder of Parquet tables and returns a result.

A job is a function of (spark, tables_dir). The folder holds <table>.parquet
for flights, airlines, airports, cancellation, flight_lines and
flight_revisions; with fmt='csv' the four star tables are read from header
CSV files <table>.csv instead, and with fmt='versions' from the newest version that another job
committed to the folder, such as a snapshot. With fmt='text' the folder holds raw on-time
text files, which the jobs over raw lines read. Jobs only build the plan; the caller decides when to act.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import (
    airport_ids,
    airspace,
    cancellations,
    changepoints,
    connections,
    dashboard,
    delay_summaries,
    delays,
    geography,
    loading,
    models,
    network,
    punctuality,
    quality,
    raw_lines,
    revisions,
    rotations,
    routes,
    sketches,
    star,
    stored_scorecard,
    text_reports,
    volume,
)
from contrail.schema import STAR_SCHEMAS
from contrail.session import new_work_dir
from contrail.sources.csv import read_csv
from contrail.sources.lines import read_text_files, read_text_lines
from contrail.sources.parquet import read_table
from contrail.sources.sinks import write_report
from contrail.sources.tables import current_version, read_versioned, write_versioned


def _t(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A table of the folder: <name>.parquet, or <name>.csv with its declared schema when fmt is 'csv', or the newest committed version when it is 'versions'."""
    if fmt == "csv":
        if name in STAR_SCHEMAS:
            return read_csv(spark, tables_dir, name)
        raise ValueError(f"{name} has no CSV form")
    if fmt == "versions":
        return read_versioned(spark, tables_dir, name)
    return read_table(spark, tables_dir, name)


def _lines(spark: SparkSession, tables_dir: str, fmt: str, numbered: bool = False) -> DataFrame:
    """Raw on-time lines: the flight_lines table, or the text files of the folder when fmt is 'text'."""
    if fmt != "text":
        return _t(spark, tables_dir, "flight_lines", fmt)
    return read_text_files(spark, tables_dir) if numbered else read_text_lines(spark, tables_dir)


def _reported(result: DataFrame, path: str | None, layout: str, order_by: list[str]) -> DataFrame:
    """Write a small result as a text report to path (default: a new folder below the shared one) and return it."""
    result = result.persist()  # a few rows, used for the report and by the caller
    write_report(result, path or new_work_dir(result.sparkSession, f"{layout}-report"), layout, order_by)
    return result


# Delays


def above_average_delays(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Top 10 flights with both delays above their table-wide means."""
    return delays.above_average_delays(_t(spark, tables_dir, "flights", fmt))


def above_average_delays_as_text(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The same top 10, ranked by the delays' decimal text."""
    return delays.above_average_delays(_t(spark, tables_dir, "flights", fmt), compare_as_text=True)


def monthly_airline_delays(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean delays per year, month and carrier."""
    return delays.monthly_airline_delays(_t(spark, tables_dir, "flights", fmt))


def delay_grew_en_route(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Flights whose arrival delay exceeds their departure delay, with carrier names."""
    return delays.delay_grew_en_route(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airlines", fmt))


def delay_grew_en_route_as_text(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The en-route filter comparing the delays' decimal text."""
    return delays.delay_grew_en_route(
        _t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airlines", fmt), compare_as_text=True
    )


def early_departures(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ten early departures ranked by scheduled departure minus delay."""
    return delays.early_departures(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airlines", fmt))


def shortest_turnaround(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ten carrier flight numbers with the smallest HHMM arrival minus departure, in SQL."""
    return delays.shortest_turnaround(
        spark, _t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airlines", fmt)
    )


def weekday_arrival_delay(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean arrival delay per day of week."""
    return delays.weekday_arrival_delay(_t(spark, tables_dir, "flights", fmt))


def daily_delay_causes(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean minutes of four delay causes per day for the default carrier, origin and month."""
    return delays.daily_delay_causes(_t(spark, tables_dir, "flights", fmt))


def monthly_taxi_times(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean taxi times per carrier and month."""
    return delays.monthly_taxi_times(_t(spark, tables_dir, "flights", fmt))


def delay_histogram(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Arrival delays per carrier in 15-minute bins."""
    return delays.delay_histogram(_t(spark, tables_dir, "flights", fmt))


def delay_percentiles(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Exact nearest-rank median and 90th percentile of arrival delay per carrier."""
    return delays.delay_percentiles(_t(spark, tables_dir, "flights", fmt))


def delay_percentiles_any_period(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", first_day: str = "2015-06-01", last_day: str = "2015-08-31", root: str | None = None
) -> DataFrame:
    """Median and 90th percentile of arrival delay per carrier from first_day to last_day.

    They come from the daily summaries below root. These are made from flights if there are none yet; after that flights isn't read.
    """
    root = root or new_work_dir(spark, "delay-summaries")
    if current_version(spark, root) is None:
        delay_summaries.add_days(spark, _t(spark, tables_dir, "flights", fmt), root)
    return delay_summaries.delay_percentiles(spark, root, date.fromisoformat(first_day), date.fromisoformat(last_day))


def route_delay_changepoints(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per route, the periods between which its usual arrival delay shifted."""
    return changepoints.route_delay_changepoints(_t(spark, tables_dir, "flights", fmt))


# Routes


def kpi_cancelled(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Cancelled flights of the default selection."""
    return routes.kpi_cancelled(_t(spark, tables_dir, "flights", fmt))


def kpi_diverted(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Diverted flights of the default selection."""
    return routes.kpi_diverted(_t(spark, tables_dir, "flights", fmt))


def kpi_late_arrivals(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Late arrivals of the default selection."""
    return routes.kpi_late_arrivals(_t(spark, tables_dir, "flights", fmt))


def kpi_late_departures(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Late departures of the default selection."""
    return routes.kpi_late_departures(_t(spark, tables_dir, "flights", fmt))


def kpi_early_arrivals(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Early arrivals of the default selection."""
    return routes.kpi_early_arrivals(_t(spark, tables_dir, "flights", fmt))


def kpi_early_departures(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Early departures of the default selection."""
    return routes.kpi_early_departures(_t(spark, tables_dir, "flights", fmt))


def kpi_on_time(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Flights of the default selection with both delays exactly zero."""
    return routes.kpi_on_time(_t(spark, tables_dir, "flights", fmt))


def route_scorecard(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The seven dashboard counts for every carrier, route, month and day."""
    return routes.route_scorecard(_t(spark, tables_dir, "flights", fmt))


def route_cancellations(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Cancellations per carrier name on the default route and month."""
    return routes.route_cancellations(
        spark, _t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airports", fmt), _t(spark, tables_dir, "airlines", fmt)
    )


def route_diversions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Diversions per carrier name on the default route."""
    return routes.route_diversions(
        spark, _t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airports", fmt), _t(spark, tables_dir, "airlines", fmt)
    )


def route_air_time(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean air time per carrier on the default route-day."""
    return routes.route_air_time(_t(spark, tables_dir, "flights", fmt))


def route_airlines(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Carriers on the default route-day."""
    return routes.route_airlines(_t(spark, tables_dir, "flights", fmt))


def route_monthly_performance(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per route and month: volume, cancellations, diversions, late arrivals, mean delays."""
    return routes.route_monthly_performance(_t(spark, tables_dir, "flights", fmt))


def route_popularity(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The ten busiest directed routes."""
    return routes.route_popularity(_t(spark, tables_dir, "flights", fmt))


def route_competition(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Carriers and Herfindahl index per directed route."""
    return routes.route_competition(_t(spark, tables_dir, "flights", fmt))


def schedule_padding(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean scheduled minus elapsed time per carrier and route."""
    return routes.schedule_padding(_t(spark, tables_dir, "flights", fmt))


def carrier_airport_share(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Carrier shares of departures at each origin airport."""
    return routes.carrier_airport_share(_t(spark, tables_dir, "flights", fmt))


def airport_delay_rank(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Origin airports ranked by mean departure delay within each month."""
    return routes.airport_delay_rank(_t(spark, tables_dir, "flights", fmt))


def hourly_departure_profile(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Volume, cancellations and mean delay by scheduled departure hour."""
    return routes.hourly_departure_profile(_t(spark, tables_dir, "flights", fmt))


def weekday_hour_delay(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean arrival delay by day of week and departure hour."""
    return routes.weekday_hour_delay(_t(spark, tables_dir, "flights", fmt))


def carrier_punctuality(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Late share of measured arrivals per carrier and month."""
    return routes.carrier_punctuality(_t(spark, tables_dir, "flights", fmt))


def monthly_volume_trend(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Monthly volume, share of year, mean arrival delay and change from the previous month."""
    return routes.monthly_volume_trend(_t(spark, tables_dir, "flights", fmt))


# Cancellations


def city_cancellations(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Cancellations per origin city for the default carrier and month."""
    return cancellations.city_cancellations(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airports", fmt))


def airline_cancellation_reasons(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Cancellations per carrier and reason label in the default month, zeros included."""
    return cancellations.airline_cancellation_reasons(_t(spark, tables_dir, "flights", fmt))


def cancellation_reason_share(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per month, cancellations by reason and each reason's share."""
    return cancellations.cancellation_reason_share(_t(spark, tables_dir, "flights", fmt))


def disrupted_airport_days(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Airport-days with a large cancelled share of departures."""
    return cancellations.disrupted_airport_days(_t(spark, tables_dir, "flights", fmt))


# Geography


def nearby_airports(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ordered pairs of airports within 100 km."""
    return geography.nearby_airports(_t(spark, tables_dir, "airports", fmt))


def nearby_airport_traffic(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Each airport's departures beside those of its neighbours within 100 km."""
    return geography.nearby_airport_traffic(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airports", fmt))


def route_distance_check(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Reported route distances beside the great-circle distance."""
    return geography.route_distance_check(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airports", fmt))


def restore_october_airports(spark: SparkSession, tables_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """The airport behind each numeric October id; writes the star with the codes restored below root (default: a new shared folder)."""
    star_tables = {name: _t(spark, tables_dir, name, fmt) for name in STAR_SCHEMAS}
    restored = airport_ids.restore_october_airports(star_tables["flights"], star_tables["airports"]).checkpoint()
    airport_ids.write_restored_star(spark, star_tables, restored, root or new_work_dir(spark, "restored-star"))
    return restored


def full_year_airport_report(spark: SparkSession, tables_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Each airport's year with its October flights, from the star that restore_october_airports stores below root."""
    root = root or new_work_dir(spark, "restored-star")
    if current_version(spark, root) is None:
        restore_october_airports(spark, tables_dir, fmt, root)
    return airport_ids.full_year_airport_report(*[read_versioned(spark, root, name) for name in ("flights", "airports", "october_airports")])


def airport_traffic(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Flights per origin airport name and coordinates."""
    return geography.airport_traffic(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airports", fmt))


def geo_rollup(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Flights and cancellations by origin country, state and city with subtotals."""
    return geography.geo_rollup(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airports", fmt))


# Star-wide


def enrich_flights(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every flight with its dimension attributes."""
    return star.enrich_flights(
        _t(spark, tables_dir, "flights", fmt),
        _t(spark, tables_dir, "airlines", fmt),
        _t(spark, tables_dir, "airports", fmt),
        _t(spark, tables_dir, "cancellation", fmt),
    )


def airline_share(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Flights per carrier name and percentage of all flights."""
    return star.airline_share(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airlines", fmt))


def parameter_domains(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Allowed values of the dashboard parameters."""
    return star.parameter_domains(_t(spark, tables_dir, "flights", fmt))


def delay_cube(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Flights and mean arrival delay over the carrier, origin and month cube."""
    return star.delay_cube(_t(spark, tables_dir, "flights", fmt))


def delay_by_haul(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean delays and cancellation rate by haul class."""
    return star.delay_by_haul(_t(spark, tables_dir, "flights", fmt))


def delay_cause_totals(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Delay minutes by cause per carrier and month."""
    return star.delay_cause_totals(_t(spark, tables_dir, "flights", fmt))


def taxi_time_by_airport(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean taxi-out of departures and taxi-in of arrivals per airport."""
    return star.taxi_time_by_airport(_t(spark, tables_dir, "flights", fmt))


def exact_distinct_tails(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Exact distinct aircraft per carrier and month."""
    return star.exact_distinct_tails(_t(spark, tables_dir, "flights", fmt))


# Raw on-time lines


def read_flight_lines(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Typed flight rows parsed from raw on-time lines."""
    return raw_lines.read_flight_lines(_lines(spark, tables_dir, fmt, numbered=True))


def airline_departure_delay(spark: SparkSession, tables_dir: str, fmt: str = "parquet", report_path: str | None = None) -> DataFrame:
    """Mean departure delay per carrier code, also written as a text report to report_path."""
    return _reported(raw_lines.airline_departure_delay(_lines(spark, tables_dir, fmt)), report_path, "airline_delay", ["airline"])


def weekday_delay(spark: SparkSession, tables_dir: str, fmt: str = "parquet", report_path: str | None = None) -> DataFrame:
    """Mean of field 12 per day of week, also written as a text report to report_path."""
    return _reported(raw_lines.weekday_delay(_lines(spark, tables_dir, fmt)), report_path, "weekday_delay", ["day_of_week"])


def weekday_totals(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sum of truncated field 12 and record count per day of week from raw lines."""
    return raw_lines.weekday_totals(_lines(spark, tables_dir, fmt))


def haul_statistics(spark: SparkSession, tables_dir: str, fmt: str = "parquet", report_path: str | None = None) -> DataFrame:
    """Flight count and distance totals per haul class, also written as a text report to report_path."""
    return _reported(raw_lines.haul_statistics(_lines(spark, tables_dir, fmt)), report_path, "haul", ["haul"])


def on_time_text_reports(spark: SparkSession, tables_dir: str, fmt: str = "text", report_root: str | None = None) -> DataFrame:
    """The three text reports on the raw on-time files of a folder, each in a new folder below report_root."""
    if fmt != "text":
        raise ValueError("the text reports read raw on-time files: use the format 'text'")
    return text_reports.on_time_text_reports(spark, tables_dir, report_root or new_work_dir(spark, "on-time-reports"))


def parse_error_report(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Counts of raw lines whose delay, weekday or field 12 fail to parse."""
    return raw_lines.parse_error_report(_lines(spark, tables_dir, fmt))


def quarantine_flight_lines(spark: SparkSession, tables_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Write typed lines and unusable lines as two tables below root (default: a new shared folder); return the unusable ones."""
    root = root or new_work_dir(spark, "flight-lines")
    version = raw_lines.write_line_split(spark, _lines(spark, tables_dir, fmt, numbered=True), root)
    return read_versioned(spark, root, "quarantine", version)


def load_flight_files(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", files: str | None = None, root: str | None = None
) -> DataFrame:
    """Load raw on-time files into the flights table stored below root and account for every line, file by file.

    files is a folder of delivered text files (default: the flight_lines table). The stored table starts as a copy of flights.
    """
    root = root or new_work_dir(spark, "flights")
    if current_version(spark, root) is None:
        write_versioned(spark, root, {"flights": _t(spark, tables_dir, "flights", fmt)})
    return loading.load_lines(spark, read_text_files(spark, files) if files else _t(spark, tables_dir, "flight_lines", fmt), root)


# Corrections and quality


def upsert_flight_revisions(spark: SparkSession, tables_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Store flights below root (default: a new shared folder), merge the correction feed into the stored table and return it."""
    root = root or new_work_dir(spark, "flights")
    write_versioned(spark, root, {"flights": _t(spark, tables_dir, "flights", fmt)})
    version = revisions.merge_revisions_into(spark, root, _t(spark, tables_dir, "flight_revisions", fmt))
    return read_versioned(spark, root, "flights", version)


def flights_as_of(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Flights as they stood on 2015-07-01 00:00 UTC."""
    return revisions.flights_as_of(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "flight_revisions", fmt))


def late_revision_report(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Corrections per flight month and how late they arrived."""
    return revisions.late_revision_report(_t(spark, tables_dir, "flight_revisions", fmt))


def dedupe_flights(spark: SparkSession, tables_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Store flights below root (default: a new shared folder), remove repeated rows from the stored table and return it."""
    root = root or new_work_dir(spark, "flights")
    write_versioned(spark, root, {"flights": _t(spark, tables_dir, "flights", fmt)})
    return read_versioned(spark, root, "flights", quality.dedupe_table_in_place(spark, root))


def validate_flights(spark: SparkSession, tables_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Count the rows that break each rule; write clean and failing rows as two tables below root (default: a new shared folder)."""
    tables = [_t(spark, tables_dir, name, fmt) for name in ("flights", "airlines", "airports")]
    quality.write_validated(spark, *tables, root or new_work_dir(spark, "validated-flights"))
    return quality.validate_flights(*tables)


def orphan_keys_report(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Fact codes missing from dimensions and dimension keys never used."""
    return quality.orphan_keys_report(
        _t(spark, tables_dir, "flights", fmt),
        _t(spark, tables_dir, "airlines", fmt),
        _t(spark, tables_dir, "airports", fmt),
        _t(spark, tables_dir, "cancellation", fmt),
    )


def suggested_key_repairs(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The most similar known key for every code that its dimension lacks."""
    dims = [_t(spark, tables_dir, name, fmt) for name in ("airlines", "airports", "cancellation")]
    return quality.suggested_key_repairs(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "flight_lines", fmt), *dims)


def validate_airports(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Problems found in the airport dimension."""
    return quality.validate_airports(_t(spark, tables_dir, "airports", fmt))


def scorecard_after_corrections(spark: SparkSession, tables_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """The route scorecard stored below root, corrected by the feed; it is started from flights if there is none yet."""
    root = root or new_work_dir(spark, "scorecard")
    flights = _t(spark, tables_dir, "flights", fmt)
    if current_version(spark, root) is None:
        stored_scorecard.start_scorecard(spark, flights, root)
    stored_scorecard.correct_scorecard(spark, flights, _t(spark, tables_dir, "flight_revisions", fmt), root)
    return stored_scorecard.read_scorecard(spark, root)


# Aircraft rotations


def tail_turnaround(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ground minutes between consecutive legs of each aircraft-day."""
    return rotations.tail_turnaround(_t(spark, tables_dir, "flights", fmt))


def fleet_needed(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The fewest aircraft that could fly each carrier's day, beside those that did."""
    return rotations.fleet_needed(_t(spark, tables_dir, "flights", fmt))


def aircraft_swaps(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Which aircraft took over from which, where one leaves from an airport it didn't land at."""
    return rotations.aircraft_swaps(_t(spark, tables_dir, "flights", fmt))


def aircraft_daily_legs(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Legs, cancellations, airports and air time per aircraft-day."""
    return rotations.aircraft_daily_legs(_t(spark, tables_dir, "flights", fmt))


def delay_propagation(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """How arrival delay carries into the next departure, per carrier."""
    return rotations.delay_propagation(_t(spark, tables_dir, "flights", fmt))


def flight_connections(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """One-stop same-carrier connections per origin, hub, destination and month."""
    return connections.flight_connections(_t(spark, tables_dir, "flights", fmt))


def missed_connections(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Planned connections per hub, carrier and month, and those broken by cancellations or delays."""
    return connections.missed_connections(_t(spark, tables_dir, "flights", fmt))


def nonstop_route_candidates(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Airport pairs that carriers connect only with a stop."""
    return connections.nonstop_route_candidates(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "airports", fmt))


def delay_root_causes(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Airports and causes where delays passed on by late aircraft began."""
    return rotations.delay_root_causes(_t(spark, tables_dir, "flights", fmt))


def flight_timestamps(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Scheduled and actual departure and arrival timestamps per flight."""
    return rotations.flight_timestamps(_t(spark, tables_dir, "flights", fmt))


# Route network


def route_graph_components(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Connected parts of the operated route network."""
    return network.route_graph_components(_t(spark, tables_dir, "flights", fmt))


def hops_from_hub(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Fewest legs from JFK to each reachable airport."""
    return network.hops_from_hub(_t(spark, tables_dir, "flights", fmt))


def airport_pagerank(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """PageRank of airports over operated flight counts."""
    return network.airport_pagerank(_t(spark, tables_dir, "flights", fmt))


def earliest_arrival_from_hub(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Earliest scheduled arrival at each airport from JFK on 15 January 2015."""
    return network.earliest_arrival_from_hub(_t(spark, tables_dir, "flights", fmt))


def hub_criticality(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """How many pairs of other airports have their shortest connection through each airport."""
    return network.hub_criticality(_t(spark, tables_dir, "flights", fmt))


def earliest_arrival_profiles(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every departure worth taking between all airports on 15 January 2015, and when it arrives."""
    return network.earliest_arrival_profiles(_t(spark, tables_dir, "flights", fmt))


# Sketches and models


def approx_delay_percentiles(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier."""
    return sketches.approx_delay_percentiles(_t(spark, tables_dir, "flights", fmt))


def approx_distinct_tails(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Estimated distinct aircraft per carrier and month."""
    return sketches.approx_distinct_tails(_t(spark, tables_dir, "flights", fmt))


def heavy_hitter_routes(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Routes carrying at least 0.2% of all flights."""
    return sketches.heavy_hitter_routes(_t(spark, tables_dir, "flights", fmt))


def predict_arrival_delay(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Predicted arrival delay of the scored flights."""
    return models.predict_arrival_delay(_t(spark, tables_dir, "flights", fmt))


def predict_cancellation(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Cancellation probability of the scored flights."""
    return models.predict_cancellation(_t(spark, tables_dir, "flights", fmt))


def airport_delay_clusters(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Origin airports in four clusters by mean delay and cancelled share."""
    return models.airport_delay_clusters(_t(spark, tables_dir, "flights", fmt))


def daily_volume_forecast(spark: SparkSession, tables_dir: str, fmt: str = "parquet", first_day: str = "2015-12-04") -> DataFrame:
    """Each carrier's flights per day in the four weeks from first_day on."""
    return volume.daily_volume_forecast(_t(spark, tables_dir, "flights", fmt), date.fromisoformat(first_day))


def carrier_rank_certainty(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """How certain it is that one carrier is more punctual than another."""
    return punctuality.carrier_rank_certainty(_t(spark, tables_dir, "flights", fmt))


# Snapshots


def write_star_snapshot(spark: SparkSession, tables_dir: str, fmt: str = "parquet", snapshot_root: str | None = None) -> DataFrame:
    """Write the star as a snapshot (flights by year and month) and report the rows written.

    Without snapshot_root the snapshot goes to a new folder below the
    session's shared folder (spark.checkpoint.dir).
    """
    from contrail.sources.sinks import snapshot_report, write_snapshot

    root = snapshot_root or new_work_dir(spark, "star-snapshot")
    tables = {name: _t(spark, tables_dir, name, fmt) for name in ("flights", "airlines", "airports", "cancellation")}
    version = write_snapshot(spark, tables, root)
    return snapshot_report(spark, root, version)


def snapshot_for_selections(spark: SparkSession, tables_dir: str, fmt: str = "parquet", snapshot_root: str | None = None) -> DataFrame:
    """Write the star with flights laid out for dashboard selections, and report what each flights file holds.

    Without snapshot_root the snapshot goes to a new folder below the session's shared folder.
    """
    from contrail.sources.sinks import selection_ranges, write_for_selections

    root = snapshot_root or new_work_dir(spark, "selection-snapshot")
    tables = {name: _t(spark, tables_dir, name, fmt) for name in ("flights", "airlines", "airports", "cancellation")}
    return selection_ranges(spark, root, write_for_selections(spark, tables, root))


# Trends and utilisation


def route_delay_trend(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Weekly flights and mean arrival delay per route with the week-on-week change."""
    return routes.route_delay_trend(_t(spark, tables_dir, "flights", fmt))


def tail_utilisation(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Days flown, legs and block minutes per aircraft and month."""
    return rotations.tail_utilisation(_t(spark, tables_dir, "flights", fmt))


def delay_cause_share(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Delay minutes by cause and their share per carrier."""
    return star.delay_cause_share(_t(spark, tables_dir, "flights", fmt))


def carrier_on_time_rate(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Share of measured arrivals less than 15 minutes late, per carrier and month."""
    return star.carrier_on_time_rate(_t(spark, tables_dir, "flights", fmt))


def airport_peak_load(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The busiest 60 minutes of each airport by take-offs and landings."""
    return airspace.airport_peak_load(_t(spark, tables_dir, "flights", fmt))


def restate_monthly_delays(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Monthly delays per carrier as first reported and after all corrections."""
    return revisions.restate_monthly_delays(_t(spark, tables_dir, "flights", fmt), _t(spark, tables_dir, "flight_revisions", fmt))


def dashboard_for_selection(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "parquet",
    origin: str = "LAX",
    destination: str = "JFK",
    airline: str = "UA",
    month: int = 1,
    day: int = 15,
) -> DataFrame:
    """Every dashboard sheet for one route, carrier, month and day."""
    tables = [_t(spark, tables_dir, name, fmt) for name in ("flights", "airports", "airlines")]
    return dashboard.dashboard_for_selection(spark, *tables, origin, destination, airline, int(month), int(day))
