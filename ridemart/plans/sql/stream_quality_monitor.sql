SELECT date_trunc('hour', received_at) AS hour_start, vendor_id, count(*) AS rows_received,
       count(*) FILTER (reason = 'missing') AS removed_missing,
       count(*) FILTER (reason = 'distance') AS removed_distance,
       count(*) FILTER (reason = 'fare') AS removed_fare,
       count(*) FILTER (reason = 'duration') AS removed_duration,
       count(reason) / count(*) AS reject_share
FROM records
WHERE source = 'trip_feed'
GROUP BY ALL
