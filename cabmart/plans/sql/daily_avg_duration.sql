SELECT date, mins AS trip_duration_mins, trip_count,
       round_even(mins / NULLIF(CAST(trip_count AS DOUBLE), 0) * 10, 0) / 10 AS avg_trip_duration
FROM (SELECT date, COALESCE(CAST(SUM(trip_duration_mins) AS DOUBLE), 0.0) AS mins,
             CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count
      FROM core90 WHERE date IS NOT NULL GROUP BY date)
