SELECT date, km AS total_trip_distance_km, trip_count,
       round_even(km / NULLIF(CAST(trip_count AS DOUBLE), 0) * 10, 0) / 10 AS avg_trip_distance
FROM (SELECT date, COALESCE(CAST(SUM(total_trip_distance_km) AS DOUBLE), 0.0) AS km,
             CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count
      FROM core90 WHERE date IS NOT NULL GROUP BY date)
