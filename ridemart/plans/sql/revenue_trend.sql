WITH daily AS (
    SELECT pickup_datetime::DATE AS trip_date, sum(total_amount) AS total_revenue
    FROM trips GROUP BY ALL
)
SELECT *,
       (SELECT sum(total_revenue) FROM daily
        WHERE trip_date BETWEEN today.trip_date - 6 AND today.trip_date) AS revenue_7d,
       (SELECT sum(total_revenue) FROM daily
        WHERE trip_date BETWEEN date_trunc('month', today.trip_date) AND today.trip_date)
           AS revenue_month_to_date,
       (SELECT today.total_revenue / total_revenue FROM daily
        WHERE trip_date = today.trip_date - 7 AND round(total_revenue, 2) <> 0) AS week_ratio
FROM daily AS today
