SELECT *, date_diff('microsecond', gap_start, gap_end) / 60e6 AS gap_minutes
FROM (SELECT vendor_id,
             lag(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime)
                 AS gap_start,
             pickup_datetime AS gap_end
      FROM trips WHERE vendor_id IS NOT NULL)
WHERE gap_minutes > 60
