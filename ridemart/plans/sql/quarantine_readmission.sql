WITH relaxed AS (
    SELECT DISTINCT * EXCLUDE (file_month)
    FROM records
    WHERE source = 'raw_trips' AND reason IS DISTINCT FROM 'missing'
      AND trip_distance BETWEEN 0 AND 200
      AND fare_amount BETWEEN 2.5 AND 1000
      AND trip_duration_min BETWEEN 1 AND 1440
)
SELECT year(pickup_datetime)::INT AS trip_year, month(pickup_datetime)::INT AS trip_month,
       count(*) FILTER (reason IS NULL) AS trips_before, count(*) AS trips_after,
       sum(if(reason IS NULL, total_amount, 0)) AS revenue_before,
       sum(total_amount) AS revenue_after
FROM relaxed
GROUP BY ALL
