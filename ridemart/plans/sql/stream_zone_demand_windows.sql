WITH memberships AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, pickup_datetime)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM feed_trips
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pickup_location_id,
       count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM memberships
GROUP BY ALL
