WITH daily AS (
    SELECT pickup_location_id, pickup_datetime::DATE AS trip_date, count(*) AS total_trips
    FROM trips GROUP BY ALL
), compared AS (
    SELECT today.pickup_location_id, today.trip_date, today.total_trips,
           coalesce(sum(earlier.total_trips), 0) / 4 AS expected_trips
    FROM (SELECT *, trip_date - unnest([7, 14, 21, 28]) AS earlier_date FROM daily) AS today
    LEFT JOIN daily AS earlier
           ON earlier.trip_date = earlier_date
          AND earlier.pickup_location_id = today.pickup_location_id
    WHERE today.pickup_location_id IS NOT NULL AND earlier_date IN (SELECT trip_date FROM daily)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, (total_trips - expected_trips) / sqrt(expected_trips + 1) AS score
FROM compared
WHERE score >= 3
