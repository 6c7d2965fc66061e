SELECT make_date(trip_year, trip_month, 1) AS pickup_month,
       coalesce(origin.district, 'Unknown') AS from_district,
       coalesce(target.district, 'Unknown') AS to_district,
       count(*) AS total_trips, sum(total_amount) AS total_revenue,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM trips
LEFT JOIN taxi_zones AS origin ON origin.location_id = pickup_location_id
LEFT JOIN taxi_zones AS target ON target.location_id = dropoff_location_id
GROUP BY ALL
