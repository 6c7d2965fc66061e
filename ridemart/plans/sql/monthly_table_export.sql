SELECT * FROM period_texts WHERE trip_year IS NOT NULL
