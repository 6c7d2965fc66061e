WITH charges AS (
    SELECT *,
           (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
            trip_distance, fare_amount, total_amount) AS compared
    FROM trips
), reversals AS (
    SELECT (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
            trip_distance, -fare_amount, -total_amount) AS compared
    FROM (SELECT DISTINCT * EXCLUDE (file_month) FROM records
          WHERE source = 'raw_trips' AND fare_amount < 0)
)
SELECT trip_year, trip_month, count(*) AS total_trips, count(cancels) AS cancelled_trips,
       sum(total_amount) AS gross_revenue, sum(if(cancels, 0, total_amount)) AS net_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY compared) AS turn FROM charges)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY compared) AS turn, true AS cancels
           FROM reversals) USING (compared, turn)
GROUP BY ALL
