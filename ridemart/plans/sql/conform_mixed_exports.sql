SELECT * EXCLUDE (file_month, received_at, trip_duration_min, reason)
FROM records
WHERE source IN ('raw_trips', 'export_trips')
