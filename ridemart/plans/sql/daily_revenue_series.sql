SELECT row_number() OVER (ORDER BY trip_year, trip_month, trip_day)::INT AS day_no,
       make_date(trip_year, trip_month, trip_day)::VARCHAR AS date_label, total_revenue
FROM daily_revenue
WHERE scope = 'monthly'
