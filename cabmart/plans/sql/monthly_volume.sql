SELECT year, month_num, month, CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count,
       year || ' - ' || month AS y_month
FROM core WHERE date <= DATE '2023-02-28' AND year IS NOT NULL AND month_num IS NOT NULL AND month IS NOT NULL
GROUP BY year, month_num, month
