SELECT trip_hour, strftime(pickup_datetime, '%-I %p') AS hour_label, count(*) AS total_trips
FROM trips
GROUP BY ALL
