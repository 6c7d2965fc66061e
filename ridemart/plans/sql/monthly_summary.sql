SELECT trip_year, trip_month, sum(total_trips)::BIGINT AS total_trips,
       sum(total_revenue) AS total_revenue,
       avg(avg_fare) AS avg_fare, avg(avg_duration_min) AS avg_duration_min,
       sum(avg_fare * total_trips) / sum(total_trips) AS avg_fare_weighted,
       sum(avg_duration_min * total_trips) / sum(total_trips) AS avg_duration_min_weighted
FROM daily_revenue
WHERE scope = 'monthly'
GROUP BY trip_year, trip_month
