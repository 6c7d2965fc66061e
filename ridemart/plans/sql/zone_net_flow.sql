WITH ends AS (
    SELECT pickup_location_id AS location_id, pickup_datetime AS moment, true AS is_pickup
    FROM trips
    UNION ALL
    SELECT dropoff_location_id, dropoff_datetime, false FROM trips
), hours AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM ends WHERE location_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(dropoffs - pickups)
              OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT
           AS day_surplus
FROM hours
