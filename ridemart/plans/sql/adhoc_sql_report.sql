SELECT trip_year, trip_month, trip_day, avg_fare, total_trips,
       count(*) FILTER (fare_amount > avg_fare) AS trips_above, max(fare_amount) AS max_fare
FROM daily_revenue JOIN trips USING (trip_year, trip_month, trip_day)
WHERE scope = 'monthly'
GROUP BY ALL
