"""Predictive models from schedule information: arrival delay, cancellation probability, airport clusters.

Flights are taken once per id; rows with id mod 5 <> 0 train and rows with
id mod 5 = 0 are scored. Features use only what is known before departure:
carrier, tail, airports, date, weekday and scheduled times, plus aggregates of
training rows. The estimators are group statistics joined back to the scored
rows, so training is a set of ordinary aggregates that scale with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import departure_hour
from contrail.operators.latest import one_per_key

DATE = ["year", "month", "day"]

# Groups from most to least specific. A scored row takes the estimate of the
# first group with enough training rows, then the global one.
# Delays are heavy-tailed, so small groups give noisy medians: only the carrier and
# scheduled hour (delays build through the day and differ by carrier) keep enough
# support; held-out error rises for day-level groups.
DELAY_LEVELS: list[list[str]] = [
    ["airline", "hour"],
    ["hour"],
]
MIN_SUPPORT = 30


MODEL_COLUMNS = [
    "id", "year", "month", "day", "airline", "tail_number", "origin_airport", "destination_airport",
    "scheduled_departure", "cancelled", "diverted", "arrival_delay",
]


def _split(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    legs = one_per_key(flights.select(*MODEL_COLUMNS), "id").withColumn("hour", departure_hour("scheduled_departure"))
    return legs.where(F.col("id") % 5 != 0), legs.where(F.col("id") % 5 == 0)


def _median(c: str) -> Column:
    return F.percentile_approx(c, 0.5, 1000).cast("double")


def predict_arrival_delay(flights: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Predicted arrival delay (minutes) for every scored flight that was neither cancelled nor diverted.

    The estimate is the training median of the most specific group with at
    least min_support training targets: the carrier at that scheduled hour,
    then the hour, then the global median. Medians minimise absolute error.
    """
    train, scored = _split(flights)
    targets = train.where(
        (F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("arrival_delay").isNotNull()
    )
    out = scored.where((F.col("cancelled") == 0) & (F.col("diverted") == 0)).select(
        "id", *{c for level in DELAY_LEVELS for c in level}
    )
    estimates = []
    for i, keys in enumerate(DELAY_LEVELS):
        stats = (
            targets.groupBy(*keys)
            .agg(_median("arrival_delay").alias(f"m{i}"), F.count(F.lit(1)).alias(f"n{i}"))
            .where(F.col(f"n{i}") >= min_support)
        )
        out = out.join(stats, keys, "left")
        estimates.append(F.col(f"m{i}"))
    overall = targets.agg(_median("arrival_delay").alias("g")).select("g").scalar()
    return out.select("id", F.coalesce(*estimates, overall, F.lit(0.0)).alias("predicted_arrival_delay"))


PRIOR_WEIGHT = 5.0


def _shrunk_rate(train: DataFrame, keys: list[str], prior: Column, weight: float, name: str) -> DataFrame:
    """Per group: (cancellations + weight * prior) / (flights + weight), from training rows."""
    label = F.col("cancelled").cast("double")
    return train.groupBy(*keys).agg(
        ((F.sum(label) + F.lit(weight) * prior) / (F.count(F.lit(1)) + F.lit(weight))).alias(name)
    )


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def predict_cancellation(flights: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Probability of cancellation for every scored flight, in [0, 1].

    Cancellation rates differ by carrier and season, and bad days cancel
    flights everywhere at once. Two training rates, each shrunk toward the
    global rate with prior_weight pseudo-flights, are combined as independent
    evidence on the log-odds scale: the carrier's rate in the month and the
    rate on the flight's date, minus the global log-odds counted twice. A
    group never seen in training falls back to the global rate.
    """
    train, scored = _split(flights)
    overall = train.agg(F.avg(F.col("cancelled").cast("double")).alias("g")).select("g").scalar()
    g = F.least(F.greatest(F.coalesce(overall, F.lit(0.0)), F.lit(1e-6)), F.lit(1 - 1e-6))
    carrier_month = _shrunk_rate(train, ["airline", "month"], g, prior_weight, "p_carrier_month")
    date = _shrunk_rate(train, DATE, g, prior_weight, "p_date")
    out = scored.select("id", "airline", *DATE).join(carrier_month, ["airline", "month"], "left").join(date, DATE, "left")

    def clipped(c: str) -> Column:
        return F.least(F.greatest(F.coalesce(F.col(c), g), F.lit(1e-6)), F.lit(1 - 1e-6))

    score = _logit(clipped("p_carrier_month")) + _logit(clipped("p_date")) - _logit(g)
    return out.select("id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-score))).alias("cancel_probability"))


def airport_delay_features(flights: DataFrame) -> DataFrame:
    """Per origin with a departure delay: mean departure delay and cancelled percentage of its rows."""
    return (
        flights.groupBy(F.col("origin_airport").alias("airport"))
        .agg(
            F.avg("departure_delay").alias("avg_departure_delay"),
            (F.sum("cancelled") * 100.0 / F.count(F.lit(1))).alias("cancel_pct"),
        )
        .where(F.col("avg_departure_delay").isNotNull())
    )


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre; a tie goes to the lower index."""
    x, y = F.col("avg_departure_delay"), F.col("cancel_pct")
    best_d = None
    best_i = None
    for i, (cx, cy) in enumerate(centres):
        d = (x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy))
        if best_d is None:
            best_d, best_i = d, F.lit(i)
        else:
            closer = d < best_d
            best_i = F.when(closer, F.lit(i)).otherwise(best_i)
            best_d = F.when(closer, d).otherwise(best_d)
    return best_i


def airport_delay_clusters(flights: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 500) -> DataFrame:
    """Origin airports in k clusters over (mean departure delay, cancelled percentage).

    Spark ML's k-means|| gives the starting centres; Lloyd rounds then run to
    an exact fixed point, so every centre is the mean of its members and every
    airport sits at its nearest centre (ties to the lower cluster). An emptied
    cluster is reseeded with the airport farthest from its own centre. The
    driver holds only the k centres.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from contrail.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(flights.sparkSession)
    points = airport_delay_features(flights).checkpoint(eager=True)
    distinct = points.select("avg_departure_delay", "cancel_pct").distinct().count()
    k = min(k, distinct)
    schema_out = "airport string, avg_departure_delay double, cancel_pct double, cluster int, center_delay double, center_cancel_pct double"
    if k == 0:
        return points.sparkSession.createDataFrame([], schema_out)
    vec = VectorAssembler(inputCols=["avg_departure_delay", "cancel_pct"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, initMode="k-means||").fit(vec)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assigned = points.withColumn("cluster", _nearest(centres))
        means = {
            r["cluster"]: (r["cx"], r["cy"])
            for r in assigned.groupBy("cluster")
            .agg(F.avg("avg_departure_delay").alias("cx"), F.avg("cancel_pct").alias("cy"))
            .collect()
        }
        new = []
        for i in range(len(centres)):
            if i in means:
                new.append(means[i])
            else:
                far = (
                    assigned.withColumn(
                        "d",
                        F.pow(F.col("avg_departure_delay") - F.lit(centres[i][0]), 2)
                        + F.pow(F.col("cancel_pct") - F.lit(centres[i][1]), 2),
                    )
                    .orderBy(F.col("d").desc(), "airport")
                    .select("avg_departure_delay", "cancel_pct")
                    .first()
                )
                new.append((far[0], far[1]))
        moved = max(abs(a - b) for old, cur in zip(centres, new) for a, b in zip(old, cur))
        centres = new
        if moved <= 1e-12 * (1.0 + max(abs(v) for c in centres for v in c)):
            break
    else:
        raise RuntimeError(f"k-means did not reach a fixed point in {max_rounds} rounds")
    final = points.withColumn("cluster", _nearest(centres).cast("int"))
    means = final.groupBy("cluster").agg(
        F.avg("avg_departure_delay").alias("center_delay"), F.avg("cancel_pct").alias("center_cancel_pct")
    )
    return final.join(F.broadcast(means), "cluster").select(
        "airport", "avg_departure_delay", "cancel_pct", "cluster", "center_delay", "center_cancel_pct"
    )
