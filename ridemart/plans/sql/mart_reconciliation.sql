WITH received AS (
    SELECT * EXCLUDE (source, file_month, received_at), bool_or(source = 'raw_trips') AS was_loaded
    FROM valid_records
    WHERE source IN ('raw_trips', 'trip_feed')
    GROUP BY ALL
)
SELECT trip_year, trip_month, count(*) AS current_trips, sum(total_amount) AS current_revenue,
       count(*) FILTER (was_loaded) AS hourly_trips,
       count(*) FILTER (was_loaded) AS daily_trips,
       sum(if(was_loaded, total_amount, 0)) AS daily_revenue,
       NOT bool_and(was_loaded) AS is_stale
FROM received
GROUP BY ALL
