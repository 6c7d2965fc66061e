"""All-pairs fastest paths between zones over the observed routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.operators.distributions import nth_value, ranked_values
from ridemart.schema import ROUTE_KEY
from ridemart.storage import materialize

# A path's cost is its duration in hundredths of a minute times this factor, plus its edge count. An
# integer minimum then selects the fastest path exactly and breaks ties by fewest edges.
_COST_PER_HUNDREDTH = 2**20

_ITERATIONS_PER_JOB = 3


def fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the ``minutes`` and ``legs`` of the fastest path for every reachable pair of zones.

    An edge (leg) is a route between two zones with at least ``min_trips`` trips, weighted by their
    lower median duration. All origins are searched at once, Bellman-Ford style: each iteration adds
    one edge to only those paths that the previous iteration improved. Paths are partitioned by
    origin, so iterations need no shuffle as long as the edge table is small enough to broadcast.
    """
    edges = materialize(_build_weighted_edges(trips, min_trips))
    self_loops = edges.selectExpr("origin", "origin AS target", "0L AS cost").distinct()
    transitions = edges.unionByName(self_loops).toDF("via", "next_stop", "leg_cost")

    paths = edges.selectExpr("*", "cost AS direct_cost", "true AS is_improved")
    while not paths.filter("is_improved").isEmpty():
        paths = paths.repartition(
            trips.sparkSession.sparkContext.defaultParallelism, "origin"
        )
        for _ in range(_ITERATIONS_PER_JOB):
            paths = _extend_paths(paths, transitions)
        paths = materialize(paths)
    return paths.select(
        F.col("origin").alias("from_location_id"),
        F.col("target").alias("to_location_id"),
        _cost_to_minutes("cost").alias("minutes"),
        (F.col("cost") % _COST_PER_HUNDREDTH).cast("int").alias("legs"),
        _cost_to_minutes("direct_cost").alias("direct_minutes"),
    )


def _build_weighted_edges(trips: DataFrame, min_trips: int) -> DataFrame:
    # Custom rules may allow negative durations, and a negative cycle would prevent convergence.
    valid_trips = trips.filter(
        "pickup_location_id != dropoff_location_id AND trip_duration_min >= 0"
    )
    median_hundredths = F.rint(nth_value(F.ceil(F.col("group_size") / 2)) * 100).cast(
        "bigint"
    )
    return (
        ranked_values(valid_trips, ROUTE_KEY, "trip_duration_min")
        .filter(F.col("group_size") >= min_trips)
        .groupBy(*ROUTE_KEY)
        .agg(median_hundredths * _COST_PER_HUNDREDTH + 1)
        .toDF("origin", "target", "cost")
    )


def _extend_paths(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one relaxation step.

    Each existing path remains a candidate, via a zero-cost self-loop or an unmatched left join row.
    """
    is_extended = F.col("leg_cost") > 0

    def previous_value(column: str) -> Column:
        return F.min(F.when(is_extended, None).otherwise(F.col(column)))

    min_cost = F.min(F.col("cost") + F.coalesce("leg_cost", F.lit(0)))
    return (
        paths.join(
            transitions,
            F.when(F.col("is_improved"), F.col("target")) == F.col("via"),
            "left",
        )
        .withColumn("target", F.coalesce("next_stop", "target"))
        .filter("origin != target")
        .groupBy("origin", "target")
        .agg(
            min_cost.alias("cost"),
            previous_value("direct_cost").alias("direct_cost"),
            (~min_cost.eqNullSafe(previous_value("cost"))).alias("is_improved"),
        )
    )


def _cost_to_minutes(cost_column: str) -> Column:
    return F.expr(f"({cost_column} DIV {_COST_PER_HUNDREDTH}) / 100")
