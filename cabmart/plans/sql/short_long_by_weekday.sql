SELECT day, is_short_trip, CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count
FROM det183 WHERE day IS NOT NULL AND is_short_trip IS NOT NULL GROUP BY day, is_short_trip
