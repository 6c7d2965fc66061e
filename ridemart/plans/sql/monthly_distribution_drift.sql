WITH measured AS (
    SELECT make_date(trip_year, trip_month, 1) AS pickup_month, measure, amount
    FROM trips UNPIVOT (amount FOR measure IN (trip_distance, fare_amount, trip_duration_min))
), both_months AS (
    SELECT pickup_month, measure, amount, 1 AS is_current FROM measured
    UNION ALL
    SELECT (pickup_month + INTERVAL 1 MONTH)::DATE, measure, amount, 0 FROM measured
), running AS (
    SELECT measure, pickup_month,
           sum(is_current) OVER pair::BIGINT AS total_trips,
           sum(1 - is_current) OVER pair::BIGINT AS previous_trips,
           sum(is_current) OVER (pair ORDER BY amount) AS current_so_far,
           sum(1 - is_current) OVER (pair ORDER BY amount) AS previous_so_far
    FROM both_months
    WINDOW pair AS (PARTITION BY measure, pickup_month)
)
SELECT measure, pickup_month, total_trips, previous_trips,
       max(abs(current_so_far / total_trips - previous_so_far / previous_trips)) AS ks_distance
FROM running
WHERE total_trips > 0 AND previous_trips > 0
GROUP BY ALL
