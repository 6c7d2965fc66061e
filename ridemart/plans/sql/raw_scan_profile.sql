WITH cells AS (
    FROM (SELECT file_month, COLUMNS(* EXCLUDE (file_month))::VARCHAR FROM raw_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
), typed AS (
    SELECT file_month, column_name, cell,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS data_type,
           if(column_type IN ('BIGINT', 'DOUBLE'), try_cast(cell AS DOUBLE), NULL) AS number
    FROM cells JOIN (DESCRIBE raw_trips) USING (column_name)
)
SELECT file_month, column_name, data_type, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM typed
GROUP BY ALL
