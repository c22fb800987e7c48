SELECT COALESCE(c.date, d.date) AS date, COALESCE(c.n, 0) AS core_trip_count, COALESCE(d.n, 0) AS detailed_trip_count,
       COALESCE(d.n, 0) - COALESCE(c.n, 0) AS extra_trips
FROM (SELECT date, CAST(SUM(trip_count) AS BIGINT) AS n FROM core GROUP BY date) c
FULL OUTER JOIN (SELECT date, CAST(SUM(trip_count) AS BIGINT) AS n FROM detailed GROUP BY date) d
  ON c.date IS NOT DISTINCT FROM d.date
