SELECT coalesce(total_trips, 'N/A') AS total_trips, coalesce(total_revenue, 'N/A') AS total_revenue,
       coalesce(avg_fare, 'N/A') AS avg_fare, coalesce(avg_duration_min, 'N/A') AS avg_duration
FROM period_texts
WHERE trip_year IS NULL
