SELECT pickup_location_id, dropoff_location_id, count(*) AS total_trips,
       sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance,
       avg(trip_duration_min) AS avg_duration_min,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS origin_share
FROM trips
GROUP BY pickup_location_id, dropoff_location_id
