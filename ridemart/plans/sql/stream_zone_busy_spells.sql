WITH marked AS (
    SELECT *, pickup_datetime - lag(pickup_datetime) OVER in_order > INTERVAL 15 MINUTES AS is_break
    FROM feed_trips WHERE pickup_location_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
), numbered AS (
    SELECT *, count(*) FILTER (is_break)
                  OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell_no
    FROM marked
)
SELECT pickup_location_id, min(pickup_datetime) AS spell_start, max(pickup_datetime) AS spell_end,
       count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM numbered
GROUP BY pickup_location_id, spell_no
