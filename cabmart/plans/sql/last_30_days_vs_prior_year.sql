SELECT current_trips, prior_trips,
       round_even(CAST(current_trips - prior_trips AS DOUBLE) / NULLIF(CAST(prior_trips AS DOUBLE), 0) * 100 * 10, 0) / 10
         AS change_perc
FROM (SELECT CAST(COALESCE(SUM(trip_count) FILTER (WHERE date BETWEEN DATE '2023-01-30' AND DATE '2023-02-28'), 0) AS BIGINT) AS current_trips,
             CAST(COALESCE(SUM(trip_count) FILTER (WHERE date BETWEEN DATE '2022-01-30' AND DATE '2022-02-28'), 0) AS BIGINT) AS prior_trips
      FROM core WHERE date IS NOT NULL)
