WITH hours AS (
    SELECT (n // 24 + 1)::INT AS weekday_no, (n % 24)::INT AS trip_hour FROM range(168) AS week (n)
), dates AS (
    SELECT isodow(pickup_datetime) AS weekday_no, count(DISTINCT pickup_datetime::DATE) AS dates
    FROM trips GROUP BY ALL
)
SELECT hours.weekday_no, hours.trip_hour, count(pickup_datetime) AS total_trips,
       count(pickup_datetime) / max(dates) AS trips_per_day,
       60 * sum(trip_distance) / sum(trip_duration_min) AS speed_mph
FROM hours
LEFT JOIN dates USING (weekday_no)
LEFT JOIN trips ON isodow(pickup_datetime) = hours.weekday_no AND trips.trip_hour = hours.trip_hour
GROUP BY ALL
