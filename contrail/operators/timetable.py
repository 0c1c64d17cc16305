"""All journeys worth taking between all stops of a timetable.

The legs of a timetable are scanned once, from the last departure to the first. When
a leg is reached, the best ways on from its destination are known for every later time, so one
vector operation gives the leg's arrival at all destinations. The destinations are dealt
to tasks; each task scans all legs, of which there is at most one per pair of stops and minute.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DESTINATIONS_PER_TASK = 64
# An arrival and a number of legs in one number, so that the smallest is the earliest arrival with the fewest legs.
STEP = 1 << 20
NEVER = np.iinfo(np.int64).max // 2
JOURNEYS = "origin string, destination string, departure int, arrival int, legs int"


def journeys(stops: list[str], legs: list[tuple[str, str, int, int]], min_connection: int) -> list[tuple[str, str, int, int, int]]:
    """(origin, stop, departure, arrival, legs) of every journey to one of the stops that no other one makes pointless."""
    column = {stop: i for i, stop in enumerate(stops)}
    # Per origin: its departures, negated so that they ascend, and the best arrivals when leaving then or later.
    left: dict[str, tuple[list[int], list[np.ndarray]]] = {}
    found = []
    ordered = sorted(legs, key=lambda leg: (-leg[2], leg[0]))
    for (departure, origin), group in groupby(ordered, key=lambda leg: (leg[2], leg[0])):
        arrivals = np.full(len(stops), NEVER)
        for _, destination, _, arrival in group:
            times, ways = left.get(destination, ([], []))
            # The ways on for whoever is ready at this time: those from the last departure at or after it.
            at = bisect_left(times, -(arrival + min_connection) + 1) - 1
            if at >= 0:
                np.minimum(arrivals, ways[at] + 1, out=arrivals)
            if destination in column:
                arrivals[column[destination]] = min(arrivals[column[destination]], arrival * STEP + 1)
        times, ways = left.setdefault(origin, ([], []))
        later = ways[-1] if ways else np.full(len(stops), NEVER)
        for i in np.flatnonzero((arrivals < NEVER) & (arrivals // STEP < later // STEP)):
            if stops[i] != origin:
                found.append((origin, stops[i], departure, *divmod(int(arrivals[i]), STEP)))
        times.append(-departure)
        ways.append(np.minimum(arrivals, later))
    return found


def all_journeys(legs: DataFrame, min_connection: int, per_task: int = DESTINATIONS_PER_TASK) -> DataFrame:
    """(origin, destination, departure, arrival, legs) of the journeys worth taking between two different stops.

    legs is (origin, destination, departure, arrival) in minutes, without nulls. A leg can follow another at the
    same stop at least min_connection minutes, one or more, after its arrival. A journey is worth taking if
    no other one between the two stops leaves no earlier and arrives no later. legs counts the fewest for these times.
    """
    if min_connection < 1:
        raise ValueError("a connection takes at least one minute")
    legs = legs.groupBy("origin", "destination", "departure").agg(F.min("arrival").alias("arrival"))
    stops = legs.select(F.col("destination").alias("stop")).distinct()
    tasks = -(-max(1, stops.count()) // per_task)
    dealt = stops.withColumn("task", F.pmod(F.xxhash64("stop"), F.lit(tasks)).cast("int"))
    every = legs.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))

    def run(some: pa.Table, all_legs: pa.Table) -> pa.Table:
        rows = [all_legs.column(c).to_pylist() for c in ("origin", "destination", "departure", "arrival")]
        found = journeys(some.column("stop").to_pylist(), list(zip(*rows)), min_connection) if some.num_rows else []
        kinds = [pa.string()] * 2 + [pa.int32()] * 3
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, kinds)], names=[f.split()[0] for f in JOURNEYS.split(", ")])

    return dealt.groupBy("task").cogroup(every.groupBy("task")).applyInArrow(run, JOURNEYS)
