"""Route-level metrics, where a route is an ordered (pickup zone, dropoff zone) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import clock, money
from ridemart.functions.text import UNKNOWN
from ridemart.operators.distributions import nth_value, quantile, ranked_values
from ridemart.operators.joins import with_zone_column
from ridemart.operators.kpis import revenue, trip_count
from ridemart.schema import ROUTE_KEY, TRIP_COLUMNS
from ridemart.storage import materialize


def filter_known_routes(df: DataFrame) -> DataFrame:
    """Keep rows with non-null pickup and dropoff zones."""
    return df.filter(" AND ".join(f"{zone_col} IS NOT NULL" for zone_col in ROUTE_KEY))


def count_trips_by_route(df: DataFrame) -> DataFrame:
    """Count trips per known route, as zone graph edges (``origin``, ``target``, ``trips``)."""
    return (
        filter_known_routes(df)
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("origin", "target", "trips")
    )


def route_matrix(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue, averages and origin share per route, including null zones."""
    origin_trips = F.sum("total_trips").over(Window.partitionBy("pickup_location_id"))
    return (
        trips.groupBy(*ROUTE_KEY)
        .agg(
            trip_count(),
            revenue(),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("trip_duration_min").alias("avg_duration_min"),
        )
        .withColumn("origin_share", F.col("total_trips") / origin_trips)
    )


def aggregate_district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return monthly trip count, revenue and fare per mile for each district pair.

    Missing districts default to 'Unknown'. Trips are pre-aggregated by route, so the zone lookup
    is joined to route totals rather than to individual trips.
    """
    route_totals = trips.groupBy(
        clock.pickup_month().alias("pickup_month"), *ROUTE_KEY
    ).agg(
        trip_count(),
        revenue(),
        F.sum("fare_amount").alias("fares"),
        F.sum("trip_distance").alias("miles"),
    )
    district_cols = ["from_district", "to_district"]
    for zone_col, name in zip(ROUTE_KEY, district_cols, strict=True):
        route_totals = with_zone_column(
            route_totals, zones, zone_col, F.col("district"), name
        )
    return (
        route_totals.fillna(UNKNOWN, district_cols)
        .groupBy("pickup_month", *district_cols)
        .agg(
            F.sum("total_trips").alias("total_trips"),
            money.exact_sum("total_revenue").alias("total_revenue"),
            F.try_divide(F.sum("fares"), F.sum("miles")).alias("fare_per_mile"),
        )
    )


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median duration, p95 duration and median fare per route."""
    unpivoted = filter_known_routes(trips).selectExpr(
        *ROUTE_KEY,
        "stack(2, false, trip_duration_min, true, fare_amount) AS (is_fare, value)",
    )
    quantiles = (
        ranked_values(unpivoted, [*ROUTE_KEY, "is_fare"], "value")
        .groupBy(*ROUTE_KEY, "is_fare", "group_size")
        .agg(quantile(0.5).alias("median"), quantile(0.95).alias("p95"))
    )
    return quantiles.groupBy(*ROUTE_KEY).agg(
        F.max("group_size").alias("total_trips"),
        F.expr("max(median) FILTER (WHERE NOT is_fare) AS median_minutes"),
        F.expr("max(p95) FILTER (WHERE NOT is_fare) AS p95_minutes"),
        F.expr("max(median) FILTER (WHERE is_fare) AS median_fare"),
    )


def fare_outliers(
    trips: DataFrame, min_trips: int = 10, fence: float = 1.5
) -> DataFrame:
    """Return trips whose fare is more than ``fence`` IQRs below the route's Q1 or above its Q3.

    Fares are compared in whole cents, so a fare exactly on the threshold is never flagged.
    """
    group_size = F.col("group_size")
    quartiles = materialize(
        ranked_values(filter_known_routes(trips), ROUTE_KEY, "fare_amount")
        .filter(group_size >= min_trips)
        .groupBy(*ROUTE_KEY)
        .agg(
            nth_value(F.ceil(group_size / 4)).alias("fare_q1"),
            nth_value(F.ceil(3 * group_size / 4)).alias("fare_q3"),
        )
        .withColumnsRenamed(dict(zip(ROUTE_KEY, ("origin", "target"), strict=True)))
    )
    fare, q1, q3 = map(money.cents, ("fare_amount", "fare_q1", "fare_q3"))
    same_route = F.expr("pickup_location_id = origin AND dropoff_location_id = target")
    is_outlier = F.greatest(fare - q3, q1 - fare) > fence * (q3 - q1)
    side = F.when(fare > q3, "high").otherwise("low")
    # Spark pushes the semi join below deduplication, so only the outliers are reshuffled.
    # If there are too many routes to broadcast, the rebalance hint lets Spark split skewed routes.
    return (
        trips.join(quartiles, same_route & is_outlier, "left_semi")
        .hint("rebalance")
        .join(quartiles, same_route)
        .select(*TRIP_COLUMNS, "fare_q1", "fare_q3", side.alias("side"))
    )
