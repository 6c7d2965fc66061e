WITH writes (write_no, save_mode, outcome, stored) AS (
    VALUES (1, 'error', 'written', ['raw_trips']),
           (2, 'append', 'written', ['raw_trips', 'trip_feed']),
           (3, 'ignore', 'skipped', ['raw_trips', 'trip_feed']),
           (4, 'error', 'refused', ['raw_trips', 'trip_feed']),
           (5, 'overwrite', 'written', ['reissued_trips'])
)
SELECT write_no, save_mode, outcome, count(source) AS row_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM writes
LEFT JOIN (SELECT DISTINCT * EXCLUDE (file_month, received_at) FROM valid_records)
       ON list_contains(stored, source)
GROUP BY ALL
