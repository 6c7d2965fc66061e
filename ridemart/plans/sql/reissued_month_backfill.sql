WITH corrected AS (
    SELECT DISTINCT * EXCLUDE (source, file_month, received_at)
    FROM valid_records
    WHERE source = 'reissued_trips'
       OR source = 'raw_trips' AND file_month NOT IN (SELECT file_month FROM reissued_trips)
)
SELECT trip_year, trip_month,
       count(*) FILTER (NOT is_after) AS trips_before,
       count(*) FILTER (is_after) AS trips_after,
       sum(if(is_after, 0, total_amount)) AS revenue_before,
       sum(if(is_after, total_amount, 0)) AS revenue_after
FROM (SELECT *, false AS is_after FROM trips UNION ALL SELECT *, true FROM corrected)
GROUP BY ALL
