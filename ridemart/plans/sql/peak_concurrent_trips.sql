WITH changes AS (
    SELECT pickup_datetime AS moment, 1 AS change FROM trips
    UNION ALL
    SELECT dropoff_datetime, -1 FROM trips
    UNION ALL
    SELECT DISTINCT dropoff_datetime::DATE::TIMESTAMP, 0 FROM trips
), levels AS (
    SELECT moment::DATE AS trip_date, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS peak_trips,
           moment AS peak_at
    FROM changes GROUP BY moment
)
FROM levels
WHERE peak_trips > 0
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY peak_trips DESC, peak_at) = 1
