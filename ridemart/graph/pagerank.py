"""Trip-weighted PageRank over zones, estimating the long-run distribution of taxis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.operators.routes import count_trips_by_route
from ridemart.storage import materialize

_ITERATIONS_PER_JOB = 7


def flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each zone's ``inbound_trips`` and PageRank ``score``; the scores sum to 1.

    The random walk follows an outbound trip with probability ``damping``. Otherwise, and always
    from a dangling node (a zone without pickups), it teleports to a random zone. Converges once
    an iteration changes the scores by less than ``tolerance`` in L1 norm.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_build_transitions(count_trips_by_route(trips)))
    zones = transitions.filter("is_stay").select(F.col("target").alias("location_id"))
    zone_count = max(zones.count(), 1)
    scores = zones.withColumn("score", F.lit(1 / zone_count))
    dangling_mass = 0.0

    while True:
        # The teleport probability is held constant within a job and updated between jobs.
        teleport_prob = (1 - damping + damping * dangling_mass) / zone_count
        for _ in range(_ITERATIONS_PER_JOB):
            scores = _update_scores(scores, transitions, damping, teleport_prob)
        scores = materialize(scores)
        total_score, dangling_mass, delta = scores.selectExpr(
            "coalesce(sum(score), 1)",
            "coalesce(sum(if(is_dead_end, score, 0)) / sum(score), 0)",
            "coalesce(sum(abs(score - previous)), 0)",
        ).first()
        scores = scores.withColumn("score", F.col("score") / total_score)
        if delta + abs(total_score - 1) < tolerance:
            return scores.select("location_id", "inbound_trips", "score")


def _build_transitions(routes: DataFrame) -> DataFrame:
    """Compute route transition probabilities (``share``) and add a zero-weight self-loop per zone.

    Self-loops keep zones without inbound trips in the result and carry each zone's previous score.
    """
    origin_trips = F.sum("trips").over(Window.partitionBy("origin"))
    self_loops = (
        routes.selectExpr("stack(2, origin, trips, target, 0L) AS (origin, departures)")
        .groupBy("origin")
        .agg(F.expr("sum(departures) = 0 AS is_dead_end"))
        .selectExpr(
            "*", "origin AS target", "0L AS trips", "0D AS share", "true AS is_stay"
        )
    )
    route_transitions = routes.withColumn("share", F.col("trips") / origin_trips)
    return route_transitions.unionByName(self_loops, allowMissingColumns=True)


def _update_scores(
    scores: DataFrame, transitions: DataFrame, damping: float, teleport_prob: float
) -> DataFrame:
    return (
        transitions.join(scores.selectExpr("location_id AS origin", "score"), "origin")
        .groupBy(F.col("target").alias("location_id"))
        .agg(
            F.expr(f"{teleport_prob!r}D + {damping!r}D * sum(share * score) AS score"),
            F.expr("max(if(is_stay, score, NULL)) AS previous"),
            F.expr("bool_or(is_dead_end) AS is_dead_end"),
            F.expr("sum(trips) AS inbound_trips"),
        )
    )
