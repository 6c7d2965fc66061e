SELECT pickup_location_id, dropoff_location_id, count(*) AS total_trips,
       quantile_cont(trip_duration_min, 0.5) AS median_minutes,
       quantile_cont(trip_duration_min, 0.95) AS p95_minutes,
       quantile_cont(fare_amount, 0.5) AS median_fare
FROM trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY ALL
