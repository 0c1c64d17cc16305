"""Building blocks against brute force: distance pairs, latest per key."""

import math
import random

from pyspark.sql import functions as F

from contrail.functions.geo import haversine_km
from contrail.operators.distance_join import pairs_within
from contrail.operators.latest import latest_per_key


def test_pairs_within_match_all_pairs(spark):
    rnd = random.Random(11)
    pts = [(f"p{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(300)]
    # Clusters at the poles and across the 180th meridian.
    pts += [(f"n{i}", 89.9 - rnd.random() * 0.5, rnd.uniform(-180, 180)) for i in range(30)]
    pts += [(f"d{i}", rnd.uniform(-1, 1), 179.8 + rnd.random() * 0.4 - (360 if rnd.random() < 0.5 else 0)) for i in range(30)]
    pts += [("nolat", None, 1.0)]
    df = spark.createDataFrame(pts, "key string, lat double, lon double")
    radius = 150.0
    got = {(r.key1, r.key2) for r in pairs_within(df, radius).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dl = math.radians(b[2]) - math.radians(a[2])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))

    located = [p for p in pts if p[1] is not None]
    want = {(a[0], b[0]) for a in located for b in located if a[0] != b[0] and hav(a, b) <= radius}
    assert got == want
    assert all((b, a) in got for a, b in got)


def test_haversine_null_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] is None


def test_latest_per_key_ignores_copies_and_order(spark):
    rows = [(1, 10, "x"), (1, 30, "z"), (1, 30, "z"), (1, 20, "y"), (2, 5, "a")]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = {r.k: r.latest for r in latest_per_key(df, "k", F.col("v"), F.col("t")).collect()}
    assert got == {1: "z", 2: "a"}
