SELECT trip_year, trip_month,
       if(make_date(trip_year, trip_month, 1) >= DATE '2025-04-01', sum(total_trips), 0)::BIGINT
           AS live_trips,
       (sum(total_trips) - live_trips)::BIGINT AS archived_trips,
       sum(total_trips)::BIGINT AS reported_trips,
       sum(total_revenue) AS reported_revenue
FROM daily_revenue
WHERE scope = 'monthly and feed'
GROUP BY trip_year, trip_month
