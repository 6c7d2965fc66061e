SELECT 'taxi_trips_clean' AS table_name, count(*) AS row_count, count(*) AS trips_covered,
       sum(total_amount) AS revenue
FROM trips
UNION ALL
SELECT 'trips_per_hour', count(DISTINCT (trip_year, trip_month, trip_hour)), count(*), NULL
FROM trips
UNION ALL
SELECT 'revenue_summary', count(*), coalesce(sum(total_trips), 0)::BIGINT, sum(total_revenue)
FROM daily_revenue WHERE scope = 'monthly'
UNION ALL
SELECT 'top_pickup_zones', count(*), coalesce(sum(total_trips), 0)::BIGINT, NULL
FROM ranked_zones WHERE zone_rank <= 50
UNION ALL
SELECT 'payment_summary', count(*), coalesce(sum(total_trips), 0)::BIGINT, sum(total_revenue)
FROM payments
