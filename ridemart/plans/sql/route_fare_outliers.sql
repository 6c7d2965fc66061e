WITH quartiles AS (
    SELECT pickup_location_id, dropoff_location_id,
           list_sort(list(fare_amount))[ceil(count(*) / 4)::INT] AS fare_q1,
           list_sort(list(fare_amount))[ceil(3 * count(*) / 4)::INT] AS fare_q3
    FROM trips
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT * EXCLUDE (trip_duration_min, trip_year, trip_month, trip_day, trip_hour),
       if(fare_amount > fare_q3, 'high', 'low') AS side
FROM trips JOIN quartiles USING (pickup_location_id, dropoff_location_id)
WHERE round(100 * greatest(fare_amount - fare_q3, fare_q1 - fare_amount))
      > 1.5 * round(100 * (fare_q3 - fare_q1))
