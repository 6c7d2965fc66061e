SELECT trip_year, trip_month, trip_day, total_revenue, avg_fare, avg_duration_min, total_trips
FROM daily_revenue
WHERE scope = 'monthly and export'
