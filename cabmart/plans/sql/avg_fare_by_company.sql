SELECT company, COUNT(*) AS trips, COUNT(fare_amount) AS fared_trips,
       round_even(CAST(SUM(fare_amount) AS DOUBLE) / NULLIF(CAST(COUNT(fare_amount) AS DOUBLE), 0) * 100, 0) / 100 AS avg_fare
FROM enh WHERE company IS NOT NULL GROUP BY company
