SELECT pickup_location_id, zone_name,
       count(*) FILTER (payment_type = 1) AS card_trips,
       count(*) FILTER (payment_type = 2) AS cash_trips,
       count(*) FILTER (coalesce(payment_type, 0) NOT IN (1, 2)) AS other_trips,
       avg((tip_amount > 0)::INT) FILTER (has_tip) AS tipped_share,
       sum(tip_amount) FILTER (has_tip) / sum(fare_amount) FILTER (has_tip) AS tip_rate
FROM (SELECT *, payment_type = 1 AND isfinite(tip_amount) AS has_tip FROM trips)
LEFT JOIN taxi_zones ON location_id = pickup_location_id
GROUP BY ALL
