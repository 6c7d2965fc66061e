SELECT trip_year, trip_month, trip_hour, count(*) AS total_trips
FROM trips
GROUP BY ALL
