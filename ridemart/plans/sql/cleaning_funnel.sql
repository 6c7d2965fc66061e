WITH stages (stage_no, stage) AS (
    VALUES (1, 'missing'), (2, 'distance'), (3, 'fare'), (4, 'duration')
), removed AS (
    SELECT stage_no, stage, count(reason) AS rows_removed
    FROM stages LEFT JOIN records ON reason = stage AND source = 'raw_trips'
    GROUP BY ALL
    UNION ALL
    SELECT 5, 'duplicate', count(*) - (SELECT count(*) FROM trips)
    FROM valid_records WHERE source = 'raw_trips'
), remaining AS (
    SELECT *,
           ((SELECT count(*) FROM raw_trips) - sum(rows_removed) OVER (ORDER BY stage_no))::BIGINT
               AS rows_out
    FROM removed
)
SELECT stage_no, stage, rows_out + rows_removed AS rows_in, rows_removed, rows_out
FROM remaining
