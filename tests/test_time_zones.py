"""Answers that involve time do not depend on the session time zone."""

import os
from collections import Counter

import pytest

from contrail import jobs


@pytest.mark.parametrize(
    "name", ["late_revision_report", "flights_as_of", "flight_timestamps", "earliest_arrival_from_hub", "route_delay_trend"]
)
def test_same_answer_in_another_zone(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = Counter(tuple(r) for r in getattr(jobs, name)(spark, tables).collect())
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = Counter(tuple(r) for r in getattr(jobs, name)(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far
