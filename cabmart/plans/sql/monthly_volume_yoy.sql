WITH m AS (
  SELECT year, month_num, CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count
  FROM core WHERE date <= DATE '2023-02-28' AND year IS NOT NULL AND month_num IS NOT NULL AND month IS NOT NULL
  GROUP BY year, month_num, month)
SELECT a.year, a.month_num, a.trip_count, b.trip_count AS prior_year_trip_count,
       round_even(CAST(a.trip_count - b.trip_count AS DOUBLE) / NULLIF(CAST(b.trip_count AS DOUBLE), 0) * 100 * 10, 0) / 10
         AS yoy_change_perc
FROM m a LEFT JOIN m b ON CAST(a.year AS INTEGER) - 1 = CAST(b.year AS INTEGER) AND a.month_num = b.month_num
