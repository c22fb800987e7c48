SELECT date, CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count FROM core90 WHERE date IS NOT NULL GROUP BY date
