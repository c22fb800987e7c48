SELECT company, tips AS tips_amount, fares AS fares_amount, trips_with_tip,
       round_even(tips / NULLIF(fares, 0) * 100 * 10, 0) / 10 AS tip_perc_of_fare,
       round_even(tips / NULLIF(CAST(trips_with_tip AS DOUBLE), 0) * 100, 0) / 100 AS tip_per_tipped_trip
FROM (SELECT company, COALESCE(CAST(SUM(tips_amount) AS DOUBLE), 0.0) AS tips,
             COALESCE(CAST(SUM(fares_amount) AS DOUBLE), 0.0) AS fares,
             CAST(COALESCE(SUM(trip_count * has_tip), 0) AS BIGINT) AS trips_with_tip
      FROM det183 WHERE company IS NOT NULL GROUP BY company)
