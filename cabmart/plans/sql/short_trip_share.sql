SELECT day, day IN ('Saturday', 'Sunday') AS is_weekend, payment_type, short_trips, trip_count,
       round_even(CAST(short_trips AS DOUBLE) / NULLIF(CAST(trip_count AS DOUBLE), 0) * 100 * 10, 0) / 10 AS short_share_perc
FROM (SELECT day, payment_type, CAST(COALESCE(SUM(trip_count * is_short_trip), 0) AS BIGINT) AS short_trips,
             CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count
      FROM det183 WHERE day IS NOT NULL AND payment_type IS NOT NULL GROUP BY day, payment_type)
