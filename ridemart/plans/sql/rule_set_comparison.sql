WITH copies AS (
    SELECT * EXCLUDE (file_month), count(*) AS copies
    FROM records WHERE source = 'raw_trips'
    GROUP BY ALL
), limits AS (
    SELECT rule_set, nullif(COLUMNS('^m(in|ax)_.*'), 'nan'::DOUBLE) AS '\0' FROM rule_sets
), judged AS (
    SELECT rule_set, coalesce(copies, 0) AS copies, total_amount,
           CASE WHEN reason = 'missing' OR copies IS NULL THEN 'missing'
                WHEN trip_distance < min_distance OR trip_distance > max_distance THEN 'distance'
                WHEN fare_amount < min_fare OR fare_amount > max_fare THEN 'fare'
                WHEN trip_duration_min < min_minutes OR trip_duration_min > max_minutes
                    THEN 'duration'
                ELSE 'kept' END AS fate
    FROM limits LEFT JOIN copies ON true
)
SELECT rule_set,
       sum(if(fate = 'missing', copies, 0))::BIGINT AS removed_missing,
       sum(if(fate = 'distance', copies, 0))::BIGINT AS removed_distance,
       sum(if(fate = 'fare', copies, 0))::BIGINT AS removed_fare,
       sum(if(fate = 'duration', copies, 0))::BIGINT AS removed_duration,
       sum(if(fate = 'kept', copies - 1, 0))::BIGINT AS removed_duplicate,
       count(*) FILTER (fate = 'kept') AS total_trips,
       sum(if(fate = 'kept', total_amount, 0)) AS total_revenue
FROM judged
GROUP BY rule_set
