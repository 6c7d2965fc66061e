WITH waits AS (
    SELECT ended.dropoff_location_id, hour(ended.dropoff_datetime)::INT AS dropoff_hour,
           date_diff('microsecond', ended.dropoff_datetime, started.pickup_datetime) / 60e6 AS wait
    FROM trips AS ended
    ASOF LEFT JOIN trips AS started
      ON started.pickup_location_id = ended.dropoff_location_id
     AND started.pickup_datetime > ended.dropoff_datetime
    WHERE ended.dropoff_location_id IS NOT NULL
)
SELECT dropoff_location_id, dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (wait <= 60) AS followed, avg(wait) FILTER (wait <= 60) AS avg_wait_min
FROM waits
GROUP BY ALL
