WITH exported AS (
    SELECT DISTINCT * EXCLUDE (source, file_month, received_at, vendor_id, rate_code_id)
    FROM valid_records WHERE source = 'export_trips'
), known AS (
    FROM exported INTERSECT SELECT * EXCLUDE (vendor_id, rate_code_id) FROM trips
)
SELECT pickup_datetime::DATE AS trip_date,
       count(*) FILTER (NOT is_known) AS total_trips,
       count(*) FILTER (is_known) AS known_trips,
       sum(if(is_known, total_amount, 0)) AS known_revenue
FROM (SELECT *, false AS is_known FROM exported UNION ALL SELECT *, true FROM known)
GROUP BY ALL
