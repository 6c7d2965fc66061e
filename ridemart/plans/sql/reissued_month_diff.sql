WITH old_version AS (
    SELECT * EXCLUDE (source, received_at, trip_duration_min, reason) FROM records
    WHERE source = 'raw_trips' AND reason IS NULL
      AND file_month IN (SELECT file_month FROM reissued_trips)
), new_version AS (
    SELECT * EXCLUDE (source, received_at, trip_duration_min, reason) FROM records
    WHERE source = 'reissued_trips' AND reason IS NULL
)
SELECT file_month, 'added' AS change_kind, * EXCLUDE (file_month)
FROM (FROM new_version EXCEPT FROM old_version)
UNION ALL
SELECT file_month, 'removed', * EXCLUDE (file_month)
FROM (FROM old_version EXCEPT FROM new_version)
