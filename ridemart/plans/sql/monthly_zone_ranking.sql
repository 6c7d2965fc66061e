WITH ranked AS (
    SELECT pickup_month,
           row_number() OVER (PARTITION BY pickup_month
                              ORDER BY total_trips DESC, pickup_location_id NULLS LAST)::INT
               AS zone_rank,
           pickup_location_id, total_trips
    FROM (SELECT make_date(trip_year, trip_month, 1) AS pickup_month, pickup_location_id,
                 count(*) AS total_trips
          FROM trips GROUP BY ALL)
)
SELECT ranked.*, earlier.zone_rank AS previous_rank,
       coalesce(earlier.total_trips, 0) AS previous_trips
FROM ranked
LEFT JOIN ranked AS earlier
       ON earlier.pickup_month + INTERVAL 1 MONTH = ranked.pickup_month
      AND earlier.pickup_location_id IS NOT DISTINCT FROM ranked.pickup_location_id
WHERE ranked.zone_rank <= 50
