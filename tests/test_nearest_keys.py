"""Nearest keys against a comparison of every value with every key."""

import random

from pyspark.sql import functions as F

from contrail.operators.nearest_keys import nearest_keys


def pairs(text):
    marked = " " + " ".join(text.upper().split()) + " "
    return {marked[i:i + 2] for i in range(len(marked) - 1)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_nearest(values, keys, least):
    found = set()
    for group, value in values:
        options = []
        for other, key in keys:
            shared, union = len(pairs(value) & pairs(key)), len(pairs(value) | pairs(key))
            if other == group and 100 * shared >= least * union:
                options.append((-shared / union, edits(" ".join(value.upper().split()), " ".join(key.upper().split())), key))
        if options:
            best = min(options)
            found.add((group, value, best[2], -best[0], sum(o[:2] == best[:2] for o in options)))
    return found


def test_equals_comparing_all(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcd é") for _ in range(n))
    keys = {("x", word(rng.randrange(0, 12))) for _ in range(80)} | {("y", word(3)) for _ in range(40)}
    values = {(rng.choice("xyz"), word(rng.randrange(0, 14))) for _ in range(150)} | {("x", k.upper() + " ") for _, k in list(keys)[:20]}
    given = spark.createDataFrame([*values, *list(values)[:30], ("x", None), (None, "ab")], "g string, v string")
    known = spark.createDataFrame([*keys, *list(keys)[:10], ("x", None)], "g string, k string")
    for least in (10, 30, 50, 100):
        got = [tuple(r) for r in nearest_keys(given, known, least).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_nearest(values, keys, least)
    assert nearest_keys(given, known.limit(0)).isEmpty() and nearest_keys(given.limit(0), known).isEmpty()


def test_misspelt_names_find_their_airport(spark, data_root):
    names = spark.read.parquet(f"{data_root}/sf0.001/airports.parquet").select(F.lit("airport"), F.col("airport"))
    clean = {" ".join(r.airport.split()) for r in names.collect()}
    spelt = {n[:4] + n[5:].lower(): n for n in clean if len(n) > 12}  # a letter is missing
    found = nearest_keys(spark.createDataFrame([("airport", v) for v in spelt], "g string, v string"), names)
    right = sum(" ".join(r.key.split()) == spelt[r.value] for r in found.collect())
    assert right >= 0.99 * len(spelt)
