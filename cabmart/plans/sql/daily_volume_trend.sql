SELECT COUNT(*) AS n_days, REGR_SLOPE(y, x) AS slope, REGR_INTERCEPT(y, x) AS intercept, REGR_R2(y, x) AS r_squared
FROM (SELECT date, CAST(SUM(trip_count) AS DOUBLE) AS y, CAST(date - DATE '2022-01-01' AS DOUBLE) AS x
      FROM core WHERE date <= DATE '2023-02-28' AND date IS NOT NULL GROUP BY date)
