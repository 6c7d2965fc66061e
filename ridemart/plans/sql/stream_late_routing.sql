SELECT received_at::DATE AS received_date,
       CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'future'
            WHEN delay > 24 * 60 THEN 'late' ELSE 'on_time' END AS lane,
       count(*) AS row_count, max(delay) AS max_delay_min
FROM (SELECT received_at,
             date_diff('microsecond', tpep_dropoff_datetime, received_at) / 60e6 AS delay
      FROM trip_feed)
GROUP BY ALL
