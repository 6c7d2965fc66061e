"""Detect resubmitted trips that exact deduplication misses because a timestamp or tip changed.

Two trips match if they are equal on :data:`MATCH_COLUMNS` and both their pickup and dropoff times
are within a tolerance of a few seconds. Pairwise comparison would be quadratic for a frequently
resubmitted record, so trips are assigned to a grid over pickup and dropoff time, with a cell width
equal to the tolerance. All trips in a cell match, a single sorted sweep finds matches between
adjacent cells, and clusters are the connected components of the cell graph.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import clock, money
from ridemart.graph.components import connected_components
from ridemart.operators.cleaning import deduplicate_trips
from ridemart.rules import STANDARD_RULES, CleaningRules
from ridemart.storage import materialize

MATCH_COLUMNS = (
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
)

# (pickup, dropoff) offsets that cover each pair of adjacent cells exactly once.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Cell ID = pickup bucket * stride + dropoff bucket. Trips span far fewer buckets than the stride.
_CELL_STRIDE = 2**24

# Wider blocks count fewer records twice but produce more false-positive candidates.
_TOLERANCES_PER_BLOCK = 4


def cluster_near_duplicates(
    records: DataFrame, within_seconds: int = 10, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per cluster of two or more trips that match directly or transitively.

    ``excess_revenue`` is the cluster's revenue excluding the trip with the highest total amount.
    """
    candidates = deduplicate_trips(
        _filter_candidates(records.filter(rules.accepts()), within_seconds)
    )
    points = materialize(_assign_grid_cells(candidates, within_seconds))
    components = connected_components(
        _find_cell_edges(points, within_seconds), within=["shared"]
    )
    members = points.join(
        components.withColumnRenamed("node", "cell"), ["cell", "shared"], "left"
    )
    return (
        _cluster_totals(members.withColumn("root", F.coalesce("root", "cell")))
        .filter("total_trips > 1")
        .select(
            "shared.*", "first_pickup", "last_pickup", "total_trips", "excess_revenue"
        )
    )


def _filter_candidates(records: DataFrame, tolerance: int) -> DataFrame:
    """Use blocking to drop records that cannot have a match, which is nearly all of them.

    Each record is counted in every pickup-time block within the tolerance, using an 8-byte hash as
    the blocking key, and is kept if its own block's count exceeds one. Hash collisions and exact
    duplicates can only cause false positives.
    """

    def build_block_key(offset: int) -> Column:
        seconds = clock.epoch_seconds("pickup_datetime") + offset
        return F.xxhash64(
            *MATCH_COLUMNS, F.floor(seconds / (tolerance * _TOLERANCES_PER_BLOCK))
        )

    block_keys = F.array_distinct(
        F.array(build_block_key(-tolerance), build_block_key(tolerance))
    )
    block_counts = (
        records.select(F.explode(block_keys).alias("block")).groupBy("block").count()
    )
    candidate_blocks = materialize(block_counts.filter("count > 1").select("block"))
    return records.join(
        candidate_blocks, build_block_key(0) == F.col("block"), "left_semi"
    )


def _assign_grid_cells(trips: DataFrame, tolerance: int) -> DataFrame:
    pickup_bucket = clock.time_bucket_index("pickup_datetime", tolerance)
    dropoff_bucket = clock.time_bucket_index("dropoff_datetime", tolerance)
    return trips.select(
        (pickup_bucket * _CELL_STRIDE + dropoff_bucket).alias("cell"),
        F.struct(*MATCH_COLUMNS).alias("shared"),
        "pickup_datetime",
        "dropoff_datetime",
        "total_amount",
    )


def _find_cell_edges(points: DataFrame, tolerance: int) -> DataFrame:
    """Return edges between adjacent cells ``a`` and ``b`` that contain a matching pair of trips.

    Each cell is swept in pickup order, tracking its running min and max dropoff time. A trip from
    a preceding cell enters the sweep at its pickup time plus the tolerance, and matches if its
    dropoff is also within the tolerance of that running range.
    """
    max_gap = clock.seconds_interval(tolerance)
    cell_offsets = [0, *(dx * _CELL_STRIDE + dy for dx, dy in _NEIGHBOUR_OFFSETS)]
    is_same_cell = F.col("step") == 0
    pickup = F.col("pickup_datetime")
    sweep_window = Window.partitionBy("b", "shared").orderBy("position")
    return (
        points.groupBy("pickup_datetime", F.col("cell").alias("a"), "shared")
        .agg(
            F.min("dropoff_datetime").alias("early"),
            F.max("dropoff_datetime").alias("late"),
        )
        .withColumn("step", F.explode(F.lit(cell_offsets)))
        .withColumns(
            {
                "b": F.col("a") + F.col("step"),
                "position": F.when(is_same_cell, pickup).otherwise(pickup + max_gap),
            }
        )
        .withColumns(
            {
                "low": F.min(F.when(is_same_cell, F.col("early"))).over(sweep_window)
                - max_gap,
                "high": F.max(F.when(is_same_cell, F.col("late"))).over(sweep_window)
                + max_gap,
            }
        )
        .filter("a != b AND late >= low AND early <= high")
        .select("a", "b", "shared")
    )


def _cluster_totals(members: DataFrame) -> DataFrame:
    """Aggregate the pickup time range, trip count and excess revenue per cluster.

    The highest amount is subtracted from a subtotal of amounts of similar magnitude, so an extreme
    outlier cannot cause precision loss in the sum of the others.
    """
    amount, subtotal, max_amount = map(F.col, ("total_amount", "subtotal", "greatest"))
    magnitude = F.signum(amount) * F.rint(F.log10(1 + F.abs(amount)))
    excess = (
        F.when(
            max_amount < F.max(max_amount).over(Window.partitionBy("root", "shared")),
            subtotal,
        )
        .when(F.col("trips") == 1, 0)
        .when(money.is_finite("greatest"), subtotal - max_amount)
        .otherwise(subtotal)
    )
    return (
        members.groupBy("root", "shared", magnitude)
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.count("*").alias("trips"),
            money.exact_sum("total_amount").alias("subtotal"),
            F.max(amount).alias("greatest"),
        )
        .withColumn("excess", excess)
        .groupBy("root", "shared")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("total_trips"),
            money.exact_sum("excess").alias("excess_revenue"),
        )
    )
