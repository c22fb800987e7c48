SELECT year, month_num, company, COUNT(taxi_id) AS active_taxis, CAST(COALESCE(SUM(trips), 0) AS BIGINT) AS trip_count,
       COALESCE(CAST(SUM(rev) AS DOUBLE), 0.0) AS total_revenue_exc_tip,
       round_even(COALESCE(CAST(SUM(rev) AS DOUBLE), 0.0) / NULLIF(CAST(COUNT(taxi_id) AS DOUBLE), 0) * 100, 0) / 100
         AS revenue_per_taxi
FROM (SELECT year, month_num, company, taxi_id, SUM(trip_count) AS trips, SUM(total_revenue_exc_tip) AS rev
      FROM detailed WHERE date <= DATE '2023-02-28' AND year IS NOT NULL AND month_num IS NOT NULL AND company IS NOT NULL
      GROUP BY year, month_num, company, taxi_id)
GROUP BY year, month_num, company
