SELECT payment_type, CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count
FROM core183 WHERE payment_type IS NOT NULL GROUP BY payment_type
