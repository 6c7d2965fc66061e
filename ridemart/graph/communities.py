"""Community detection: find groups of zones that exchange more trips than their volumes predict.

Optimizes weighted modularity with the two steps of the Louvain method (Blondel et al., 2008):
moving a zone to another community, and merging communities. Simultaneous moves can cancel each
other out, so an iteration applies only those guaranteed to improve modularity regardless of its
other moves. The best move is always included, so modularity increases with every iteration.

A ``unit`` is a graph node: a zone or a contracted community. ``volume`` is its weighted degree,
``home`` is its current community, and ``home_volume`` is that community's total volume.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.operators.routes import count_trips_by_route
from ridemart.storage import materialize


def service_areas(trips: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return each zone's ``linked_trips`` and ``community`` (the lowest zone id in the community).

    Stops when no zone move or community merge improves modularity by more than ``tolerance``.
    """
    links = materialize(
        count_trips_by_route(trips)
        .filter("origin != target")
        .selectExpr(
            "stack(2, origin, target, target, origin) AS (unit, other)",
            "trips AS weight",
        )
    )
    volumes = links.groupBy("unit").agg(F.sum("weight").alias("volume"))
    zones = materialize(
        volumes.selectExpr("*", "unit AS home", "volume AS home_volume")
    )
    total, community_count = zones.agg(
        F.sum("volume").cast("double"), F.count("*")
    ).first()

    community_volume = F.sum("volume").over(Window.partitionBy("home"))
    steps = cycle((_reassign_nodes, _merge_communities))
    stalled_iterations = 0
    while community_count > 1 and stalled_iterations < 2:
        step = next(steps)
        updated_zones = materialize(
            step(zones, links, total).withColumn("home_volume", community_volume)
        )
        best_gain, new_community_count = updated_zones.agg(
            F.max("gain"), F.count_distinct("home")
        ).first()
        # A low-volume zone gains little by joining a community, but should not remain a singleton.
        if 2 * best_gain / total > tolerance or new_community_count < community_count:
            zones = updated_zones.drop("gain")
            community_count = new_community_count
            stalled_iterations = 0
        else:
            stalled_iterations += 1

    return zones.select(
        F.col("unit").alias("location_id"),
        F.col("volume").alias("linked_trips"),
        F.min("unit").over(Window.partitionBy("home")).alias("community"),
    )


def _reassign_nodes(units: DataFrame, links: DataFrame, total: float) -> DataFrame:
    """Run one local-moving step; return each node's new ``home`` and its best move's ``gain``."""
    return _apply_safe_moves(_find_best_moves(units, links, total), total)


def _merge_communities(zones: DataFrame, links: DataFrame, total: float) -> DataFrame:
    """Contract each community to a single node and run one local-moving step on that graph."""
    communities = zones.selectExpr(
        "home AS unit", "home_volume AS volume", "home", "home_volume"
    )
    community_links = (
        links.join(zones.select("unit", "home"), "unit")
        .join(zones.selectExpr("unit AS other", "home AS other_home"), "other")
        .selectExpr(
            "home AS unit",
            "other_home AS other",
            "if(home = other_home, 0, weight) AS weight",
        )
    )
    merged = _reassign_nodes(communities.distinct(), community_links, total)
    community_mapping = merged.selectExpr("unit AS old_home", "home", "gain")
    members = zones.selectExpr("unit", "volume", "home AS old_home")
    return members.join(community_mapping, "old_home").drop("old_home")


def _find_best_moves(units: DataFrame, links: DataFrame, total: float) -> DataFrame:
    """Find each node's best ``target`` and its ``gain`` in edge weight if no other node moves."""

    def excess_weight(weight: Column, community_volume: Column) -> Column:
        """Return the node's edge weight to a community minus that expected from their volumes."""
        return weight - F.col("volume") * (community_volume / total)

    is_current_community = F.col("target") == F.col("home")
    weight = F.col("weight")
    candidate = F.struct(
        excess_weight(weight, F.col("target_volume")).alias("pull"), "target"
    )
    best_candidate = F.max(F.when(~is_current_community, candidate))
    internal_weight = F.sum(F.when(is_current_community, weight).otherwise(0))
    gain = best_candidate["pull"] - excess_weight(
        internal_weight, F.col("home_volume") - F.col("volume")
    )

    neighbours = units.selectExpr(
        "unit AS other", "home AS target", "home_volume AS target_volume"
    )
    return (
        links.join(neighbours, "other")
        .groupBy("unit", "target", "target_volume")
        .agg(F.sum("weight").alias("weight"))
        .join(units, "unit")
        .groupBy(*units.columns)
        .agg(
            best_candidate["target"].alias("target"),
            F.coalesce(gain, F.lit(0.0)).alias("gain"),
        )
    )


def _apply_safe_moves(moves: DataFrame, total: float) -> DataFrame:
    """Apply the moves that are guaranteed to improve modularity when made simultaneously.

    Each community either loses or gains nodes, as set by the best move involving it, so no move
    loses an edge its gain depends on. The volume of higher-ranked moves out of its source and into
    its target can still reduce that gain, so a node moves only if its gain exceeds that penalty.
    """
    gain_window = Window.orderBy(F.desc("gain"), "volume", "unit")
    is_allowed = F.col("is_leaving") == F.first("is_leaving").over(
        gain_window.partitionBy("area")
    )
    cumulative_volume = F.sum("volume").over(
        gain_window.partitionBy("area", "is_leaving")
    )
    penalty = F.col("volume") * (F.sum("volume_ahead") / total)
    should_move = F.bool_and("is_allowed") & (F.col("gain") > penalty)
    return (
        moves.selectExpr(
            "*", "stack(2, home, true, target, false) AS (area, is_leaving)"
        )
        .withColumns(
            {
                "is_allowed": is_allowed,
                "volume_ahead": cumulative_volume - F.col("volume"),
            }
        )
        .groupBy("unit", "volume", "home", "target", "gain")
        .agg(should_move.alias("goes"))
        .selectExpr("unit", "volume", "if(goes, target, home) AS home", "gain")
    )
