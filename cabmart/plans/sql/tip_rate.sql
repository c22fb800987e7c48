SELECT company, payment_type, trips_with_tip, trip_count,
       round_even(CAST(trips_with_tip AS DOUBLE) / NULLIF(CAST(trip_count AS DOUBLE), 0) * 100 * 10, 0) / 10 AS tip_rate
FROM (SELECT company, payment_type, CAST(COALESCE(SUM(trip_count * has_tip), 0) AS BIGINT) AS trips_with_tip,
             CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count
      FROM det183 WHERE company IS NOT NULL AND payment_type IS NOT NULL GROUP BY company, payment_type)
