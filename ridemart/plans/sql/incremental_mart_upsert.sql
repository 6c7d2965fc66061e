SELECT fresh.* EXCLUDE (scope),
       CASE WHEN stale.total_trips IS NULL THEN 'inserted'
            WHEN stale.total_trips < fresh.total_trips THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (FROM daily_revenue WHERE scope = 'monthly and feed') AS fresh
LEFT JOIN (FROM daily_revenue WHERE scope = 'monthly') AS stale
    USING (trip_year, trip_month, trip_day)
