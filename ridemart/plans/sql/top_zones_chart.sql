SELECT row_number() OVER (ORDER BY zone_rank DESC)::INT AS bar_no, pickup_location_id,
       'Zone ' || pickup_location_id AS zone_label, total_trips
FROM ranked_zones
WHERE zone_rank <= 20
