"""All sheets of the delay dashboard for one chosen route, carrier, month and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import cancellations, delays, routes

# The dashboard's count sheets and the scorecard column behind each.
COUNT_SHEETS = {
    "kpi_cancelled": "cancelled_flights",
    "kpi_diverted": "diverted_flights",
    "kpi_late_arrivals": "late_arrivals",
    "kpi_late_departures": "late_departures",
    "kpi_early_arrivals": "early_arrivals",
    "kpi_early_departures": "early_departures",
    "kpi_on_time": "on_time_flights",
}


def _rows(sheet: str, result: DataFrame, keys: list[str]) -> DataFrame:
    """A sheet's values one per row: its key values joined by '|', the column's name and the number."""
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]) if keys else F.lit("")
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in result.columns if c not in keys]
    return result.select(F.lit(sheet).alias("sheet"), item.alias("item"), F.explode(F.array(*values)).alias("v")).select("sheet", "item", "v.measure", "v.value")


def dashboard_for_selection(
    spark: SparkSession,
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    origin: str = "LAX",
    destination: str = "JFK",
    airline: str = "UA",
    month: int = 1,
    day: int = 15,
) -> DataFrame:
    """(sheet, item, measure, value): every number of every dashboard sheet for the selection.

    The seven counts come from one pass over the selected flights; the other sheets are those of
    the queries of the same name, with the selection's values where they have a control.
    """
    route = {"origin": origin, "destination": destination}
    counts = routes.route_kpis(flights, **route, airline=airline, month=month, day=day)
    named = F.array(*[
        F.struct(F.lit(s).alias("sheet"), F.lit("").alias("item"), F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for s, c in COUNT_SHEETS.items()
    ])
    sheets = [
        counts.select(F.inline(named)),
        _rows("route_air_time", routes.route_air_time(flights, **route, month=month, day=day), ["airline"]),
        _rows("daily_delay_causes", delays.daily_delay_causes(flights, airline, origin, month), ["day", "cause"]),
        _rows("city_cancellations", cancellations.city_cancellations(flights, airports, airline, month), ["country", "state", "city"]),
        _rows("airline_cancellation_reasons", cancellations.airline_cancellation_reasons(flights, month), ["airline", "reason"]),
        _rows("monthly_taxi_times", delays.monthly_taxi_times(flights), ["airline", "month"]),
        _rows("route_cancellations", routes.route_cancellations(spark, flights, airports, airlines, **route, month=month), ["airline_name"]),
        _rows("route_diversions", routes.route_diversions(spark, flights, airports, airlines, **route), ["airline_name"]),
    ]
    out = sheets[0]
    for sheet in sheets[1:]:
        out = out.unionByName(sheet)
    return out
