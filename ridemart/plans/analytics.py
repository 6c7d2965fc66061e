"""Analytics queries for demand, revenue and zone-to-zone traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.graph.communities import service_areas
from ridemart.graph.pagerank import flow_rank
from ridemart.graph.paths import fastest_paths
from ridemart.operators import demand, revenue, routes, sketches, timeline
from ridemart.operators.joins import with_zone_column
from ridemart.operators.sampling import stratified_sample
from ridemart.sources.dataset import ZONES, load_records, load_table, load_trips
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.tables import ROUTE_SKETCHES


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, revenue, mean distance and mean duration per origin-destination pair.

    Routes are directed. ``origin_share`` is the route's share of all trips from its pickup zone.
    """
    return routes.route_matrix(load_trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th percentile travel time and the median fare per route.

    The percentiles are exact and, unlike a mean, robust to outliers such as a meter left running.
    """
    return routes.travel_times(load_trips(spark, data_dir))


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trips and revenue by pickup and dropoff district.

    Zones that are null, missing from the lookup table or have no district map to 'Unknown', so no
    trips are dropped.
    """
    return routes.aggregate_district_flows(
        load_trips(spark, data_dir), load_table(spark, data_dir, ZONES)
    )


def monthly_zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 50 pickup zones by trip count, with their previous month's rank.

    ``previous_rank`` is not capped at 50, so new entries also show their earlier rank.
    """
    return demand.monthly_zone_ranking(load_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and traffic speed for each hour of the week.

    All 168 hours have a row, for shift planning. ``trips_per_day`` is normalized by the number of
    times each weekday occurs in the period.
    """
    return demand.weekday_hour_demand(load_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrivals, departures and cumulative net inflow of cabs per zone.

    ``day_surplus`` resets at midnight. A negative value implies that cabs arrived empty.
    """
    return demand.zone_net_flow(load_trips(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a zone's pickups far exceeded its recent baseline.

    Spikes suggest special events. ``score`` is the excess over the same weekday in the previous
    four weeks, divided by the expected noise in the count.
    """
    return demand.demand_spikes(load_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, a lower bound on required fleet size.

    ``peak_at`` is when the peak was first reached. A trip spanning midnight counts on both days.
    """
    return timeline.peak_concurrency(load_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from a dropoff to the next pickup in the same zone.

    This is a proxy for cab idle time. Only waits of up to an hour count as ``followed``.
    """
    return timeline.next_pickup_waits(load_trips(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and month-to-date revenue, with a week-over-week comparison.

    Windows use calendar dates rather than row offsets, so gaps do not pull in older days.
    """
    return revenue.revenue_trend(load_trips(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trips and revenue by month, zone, vendor and payment code.

    The cube serves pivot tables without rescanning trips. ``rolled_up`` is a bitmask of the
    rolled-up dimensions, with values 8, 4, 2 and 1 in the order listed.
    """
    return revenue.revenue_cube(load_trips(spark, data_dir))


def zone_payment_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize card and cash usage, and card tip frequency and size, per pickup zone.

    Cash tips are not recorded, so including cash trips would bias the tip metrics downward.
    """
    zones = load_table(spark, data_dir, ZONES)
    return revenue.zone_payment_and_tips(load_trips(spark, data_dir), zones)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the passenger flow graph.

    ``score`` is the zone's PageRank, which is high for zones that receive trips from busy zones.
    """
    return flow_rank(load_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones over the observed routes.

    Zone pairs with no direct trips are included. ``direct_minutes`` is provided for comparison.
    """
    return fastest_paths(load_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities from trips alone, then join each zone's official district.

    Zones in the same ``community`` form a service area with a high share of internal trips.
    """
    communities = service_areas(load_trips(spark, data_dir))
    zones = load_table(spark, data_dir, ZONES)
    enriched = with_zone_column(
        communities, zones, "location_id", F.col("district"), "district"
    )
    return enriched.select("location_id", "district", "linked_trips", "community")


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route sketches and estimate distinct routes per day, per month and overall.

    Distinct counts are not additive, but sketches are mergeable, so any period can be queried
    later without rescanning trips.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.write(
        ROUTE_SKETCHES,
        sketches.build_daily_route_sketches(load_records(spark, data_dir)),
    )
    return sketches.estimate_distinct_routes(warehouse.read(ROUTE_SKETCHES))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent routes directly from the monthly files.

    This takes one scan and shuffles no rows, so it is much faster than a refresh. Duplicates are
    counted.
    """
    return sketches.estimate_frequent_routes(load_records(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of trips, stratified to cover every pickup zone.

    The sample is small enough for ad hoc exploration. Sum ``weight`` to estimate trip counts.
    """
    return stratified_sample(load_trips(spark, data_dir))
