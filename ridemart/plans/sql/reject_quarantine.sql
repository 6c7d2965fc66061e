SELECT * EXCLUDE (source, received_at, trip_duration_min),
       concat_ws(',',
           if(reason = 'missing', 'missing', NULL),
           if(NOT isnan(trip_distance) AND trip_distance NOT BETWEEN 0.1 AND 200, 'distance', NULL),
           if(NOT isnan(fare_amount) AND fare_amount NOT BETWEEN 2.5 AND 1000, 'fare', NULL),
           if(trip_duration_min NOT BETWEEN 1 AND 300, 'duration', NULL)) AS broken_rules
FROM records
WHERE source = 'raw_trips' AND reason IS NOT NULL
