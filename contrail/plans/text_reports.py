"""The three text reports on raw on-time files, each written to a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import raw_lines
from contrail.session import join_path
from contrail.sources.lines import read_text_lines
from contrail.sources.sinks import write_report

# Report name: query, text layout, label column, measures.
REPORTS = {
    "airline_departure_delay": (raw_lines.airline_departure_delay, "airline_delay", "airline", ["avg_departure_delay"]),
    "weekday_delay": (raw_lines.weekday_delay, "weekday_delay", "day_of_week", ["avg_delay"]),
    "haul_statistics": (raw_lines.haul_statistics, "haul", "haul", ["total_flights", "total_distance", "max_distance", "avg_distance"]),
}


def on_time_text_reports(spark: SparkSession, input_dir: str, output_root: str) -> DataFrame:
    """Report on every raw on-time file below input_dir: text lines in <output_root>/<report>, and all numbers as rows.

    Fails when a report's folder already exists and leaves that folder as it is.
    """
    lines = read_text_lines(spark, input_dir)
    numbers = None
    for report, (query, layout, label, measures) in REPORTS.items():
        result = query(lines).persist()  # a few rows, used for the text and the numbers
        write_report(result, join_path(output_root, report), layout, [label])
        values = [F.col(m).cast("double").alias(m) for m in measures]
        rows = result.select(F.lit(report).alias("report"), F.col(label).cast("string").alias("label"), *values)
        rows = rows.unpivot(["report", "label"], measures, "measure", "value")
        numbers = rows if numbers is None else numbers.unionByName(rows)
    return numbers


ON_TIME_TEXT_REPORTS_SQL = f"""
WITH airline AS ({raw_lines.AIRLINE_DEPARTURE_DELAY_SQL}), weekday AS ({raw_lines.WEEKDAY_DELAY_SQL}), haul AS ({raw_lines.HAUL_STATISTICS_SQL})
SELECT 'airline_departure_delay' AS report, airline AS label, 'avg_departure_delay' AS measure, CAST(avg_departure_delay AS DOUBLE) AS value FROM airline
UNION ALL SELECT 'weekday_delay', CAST(day_of_week AS VARCHAR), 'avg_delay', avg_delay FROM weekday
UNION ALL SELECT 'haul_statistics', haul, 'total_flights', total_flights FROM haul
UNION ALL SELECT 'haul_statistics', haul, 'total_distance', total_distance FROM haul
UNION ALL SELECT 'haul_statistics', haul, 'max_distance', max_distance FROM haul
UNION ALL SELECT 'haul_statistics', haul, 'avg_distance', avg_distance FROM haul
"""
