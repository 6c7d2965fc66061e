SELECT * EXCLUDE (source, file_month, received_at, trip_duration_min, reason),
       count(*) AS copies, count(DISTINCT file_month) AS files,
       min(file_month) AS first_file, max(file_month) AS last_file
FROM records
WHERE source = 'raw_trips' AND reason IS NULL
GROUP BY ALL
HAVING count(*) > 1
