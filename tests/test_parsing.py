"""Strict parsing and clock expressions against plain Python definitions, on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.clock import clock_minutes, departure_hour
from contrail.functions.parse import parse_decimal, parse_int
from contrail.sources.lines import kept_records, split_fields

FIELD = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.sampled_from(["", " 5", "5 ", "+5", "-0", "5.0", "7.9", "7.", ".5", "1e2", "abc", "NA", "-", "+", "0005"]),
    st.text(alphabet="0123456789+-. ae", max_size=6),
)


def py_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def py_decimal(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", s):
        return None
    return float(s)


@settings(max_examples=25, deadline=None)
@given(st.lists(FIELD, min_size=1, max_size=40))
def test_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r[0], r[1]) for r in df.select(parse_int("s"), parse_decimal("s")).collect()]
    assert got == [(py_int(v), py_decimal(v)) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["", "1", "ab", " "]), min_size=0, max_size=30), min_size=1, max_size=20))
def test_split_drops_only_trailing_empties(spark, rows):
    lines = [",".join(r) for r in rows]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    want = []
    for x in lines:
        parts = x.split(",")
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        want.append(parts)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 2400), min_size=1, max_size=50))
def test_clock_minutes_and_hour(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t int")
    got = [(r[0], r[1]) for r in df.select(clock_minutes("t"), departure_hour("t")).collect()]
    assert got == [((v // 100 * 60 + v % 100) % 1440, (v // 100) % 24) for v in values]


def test_kept_records_split_each_line_once(spark):
    full = ",".join(str(k) for k in range(24))
    short = ",".join(str(k) for k in range(23))
    texts = [full, full + ",,,", "," * 23 + "x", full + ",é", short, short + ",,,,", "," * 30, "", "YEAR," + full, None]
    kept = kept_records(spark.createDataFrame([(t,) for t in texts], "line string"))
    assert [(r.line, len(r.fields)) for r in kept.collect()] == [(full, 24), (full + ",,,", 24), ("," * 23 + "x", 24), (full + ",é", 25)]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
