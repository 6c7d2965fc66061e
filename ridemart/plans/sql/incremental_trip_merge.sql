WITH arrivals AS (
    SELECT * EXCLUDE (source, file_month, received_at),
           date_trunc('week', min(received_at))::DATE AS week_start,
           bool_or(source = 'raw_trips') AS was_loaded
    FROM valid_records
    WHERE source IN ('raw_trips', 'trip_feed')
    GROUP BY ALL
), weeks AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS rows_received,
           count(reason) AS rows_rejected
    FROM records WHERE source = 'trip_feed'
    GROUP BY ALL
), merged AS (
    SELECT *, (SELECT count(*) FROM arrivals
               WHERE arrivals.week_start = weeks.week_start AND NOT was_loaded) AS rows_inserted
    FROM weeks
)
SELECT *, rows_received - rows_rejected - rows_inserted AS rows_repeated,
       ((SELECT count(*) FROM trips) + sum(rows_inserted) OVER (ORDER BY week_start))::BIGINT
           AS table_rows
FROM merged
