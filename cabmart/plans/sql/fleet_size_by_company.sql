SELECT company, active_taxis, rev AS total_revenue_exc_tip,
       round_even(rev / NULLIF(CAST(active_taxis AS DOUBLE), 0) * 100, 0) / 100 AS revenue_per_taxi
FROM (SELECT company, COUNT(DISTINCT taxi_id) AS active_taxis,
             COALESCE(CAST(SUM(total_revenue_exc_tip) AS DOUBLE), 0.0) AS rev
      FROM det183 WHERE company IS NOT NULL GROUP BY company)
