SELECT *, total_trips / sum(total_trips) OVER (PARTITION BY file_month) AS file_share
FROM (SELECT file_month, make_date(trip_year, trip_month, 1) AS pickup_month,
             date_diff('month', make_date(trip_year, trip_month, 1), file_month)::INT
                 AS months_late,
             count(*) AS total_trips, sum(total_amount) AS total_revenue
      FROM (SELECT DISTINCT * FROM valid_records WHERE source = 'raw_trips')
      GROUP BY ALL)
