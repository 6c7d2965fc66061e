WITH delivered AS NOT MATERIALIZED (
    SELECT 'raw_trips' AS source, * FROM raw_trips
    UNION ALL BY NAME
    SELECT 'reissued_trips' AS source, * FROM reissued_trips
    UNION ALL BY NAME
    SELECT 'trip_feed' AS source, * FROM trip_feed
    UNION ALL BY NAME
    SELECT 'export_trips' AS source,
           try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) AS tpep_pickup_datetime,
           try_cast(trim(tpep_dropoff_datetime) AS TIMESTAMP) AS tpep_dropoff_datetime,
           try_cast(trunc(passenger_count) AS BIGINT) AS passenger_count,
           trip_distance, PULocationID, DOLocationID, payment_type::BIGINT AS payment_type,
           fare_amount, tip_amount, total_amount
    FROM export_trips
),

-- Every delivered row under warehouse names; reason is the first rule it breaks.
records AS NOT MATERIALIZED (
    SELECT source, file_month, received_at,
           VendorID AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           passenger_count, trip_distance,
           RatecodeID AS rate_code_id,
           PULocationID AS pickup_location_id,
           DOLocationID AS dropoff_location_id,
           payment_type, fare_amount, tip_amount, total_amount,
           round(date_diff('second', date_trunc('second', tpep_pickup_datetime),
                           date_trunc('second', tpep_dropoff_datetime)) / 60, 2)
               AS trip_duration_min,
           CASE WHEN trip_duration_min IS NULL
                  OR coalesce(isnan(trip_distance), true)
                  OR coalesce(isnan(fare_amount), true)
                  OR coalesce(isnan(total_amount), true) THEN 'missing'
                WHEN trip_distance NOT BETWEEN 0.1 AND 200 THEN 'distance'
                WHEN fare_amount NOT BETWEEN 2.5 AND 1000 THEN 'fare'
                WHEN trip_duration_min NOT BETWEEN 1 AND 300 THEN 'duration'
           END AS reason
    FROM delivered
),

valid_records AS NOT MATERIALIZED (
    SELECT * EXCLUDE (reason),
           year(pickup_datetime)::INT AS trip_year, month(pickup_datetime)::INT AS trip_month,
           day(pickup_datetime)::INT AS trip_day, hour(pickup_datetime)::INT AS trip_hour
    FROM records
    WHERE reason IS NULL
),

trips AS (
    SELECT DISTINCT * EXCLUDE (source, file_month, received_at)
    FROM valid_records WHERE source = 'raw_trips'
),

feed_trips AS (
    SELECT DISTINCT * EXCLUDE (source, file_month, received_at)
    FROM valid_records WHERE source = 'trip_feed'
),

-- The sets of sources that are cleaned together.
scopes (scope, source) AS (
    VALUES ('monthly', 'raw_trips'),
           ('feed', 'trip_feed'),
           ('monthly and feed', 'raw_trips'), ('monthly and feed', 'trip_feed'),
           ('monthly and export', 'raw_trips'), ('monthly and export', 'export_trips')
),

-- Sums of whole hundredths are exact, and so is a quotient that ends in a half.
daily_revenue AS NOT MATERIALIZED (
    SELECT scope, trip_year, trip_month, trip_day,
           sum(round(total_amount * 100)) / 100 AS total_revenue,
           round(sum(round(fare_amount * 100)) / count(*)) / 100 AS avg_fare,
           round(sum(round(trip_duration_min * 100)) / count(*)) / 100 AS avg_duration_min,
           count(*) AS total_trips
    FROM (SELECT DISTINCT * EXCLUDE (source, file_month, received_at)
          FROM valid_records JOIN scopes USING (source))
    GROUP BY ALL
),

-- The dashboard's texts per month, and over all months where trip_year is null.
period_texts AS (
    SELECT trip_year, trip_month,
           format('{:,}', sum(total_trips)::BIGINT) AS total_trips,
           format('${:,.2f}', sum(round(total_revenue * 100)) / 100) AS total_revenue,
           format('${:.2f}', sum(round(avg_fare * 100)) / (100 * count(*))) AS avg_fare,
           format('{:.1f} min', sum(round(avg_duration_min * 100)) / (100 * count(*)))
               AS avg_duration_min
    FROM daily_revenue
    WHERE scope = 'monthly'
    GROUP BY GROUPING SETS ((trip_year, trip_month), ())
),

payments AS (
    SELECT payment_type,
           CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
                WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided Trip' ELSE 'Unknown' END AS payment_label,
           count(*) AS total_trips,
           sum(round(total_amount * 100)) / 100 AS total_revenue,
           round(sum(round(tip_amount * 100)) / count(tip_amount)) / 100 AS avg_tip_amount
    FROM trips
    GROUP BY payment_type
),

ranked_zones AS (
    SELECT pickup_location_id, count(*) AS total_trips,
           row_number() OVER (ORDER BY count(*) DESC, pickup_location_id NULLS LAST) AS zone_rank
    FROM trips
    GROUP BY pickup_location_id
)

