WITH newest AS (
  SELECT * FROM enh QUALIFY ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY landed_at DESC, file_path DESC) = 1
),
t AS (
  SELECT *, CAST(has_tip AS DOUBLE) AS tip FROM newest WHERE trip_date BETWEEN DATE '2022-08-30' AND DATE '2023-02-28'
),
v AS (
  SELECT 'company' AS factor, company AS value, tip FROM t
  UNION ALL SELECT 'payment_type', payment_type, tip FROM t
  UNION ALL SELECT 'taxi_id', taxi_id, tip FROM t
  UNION ALL SELECT 'pickup_community_area', CAST(pickup_community_area AS VARCHAR), tip FROM t
  UNION ALL SELECT 'dropoff_community_area', CAST(dropoff_community_area AS VARCHAR), tip FROM t
  UNION ALL SELECT 'hour', CAST(hour(trip_start_timestamp) AS VARCHAR), tip FROM t
  UNION ALL SELECT 'distance', CASE WHEN trip_distance_miles >= 16 THEN '16' WHEN trip_distance_miles >= 8 THEN '8'
    WHEN trip_distance_miles >= 4 THEN '4' WHEN trip_distance_miles >= 2 THEN '2' WHEN trip_distance_miles >= 1 THEN '1'
    WHEN trip_distance_miles >= 0 THEN '0' END, tip FROM t
  UNION ALL SELECT 'duration', CASE WHEN trip_duration_mins >= 40 THEN '40' WHEN trip_duration_mins >= 20 THEN '20'
    WHEN trip_duration_mins >= 10 THEN '10' WHEN trip_duration_mins >= 5 THEN '5' WHEN trip_duration_mins >= 0 THEN '0' END, tip FROM t
),
g AS (SELECT factor, value, COUNT(*) AS n, AVG(tip) AS p FROM v GROUP BY factor, value),
s AS (
  SELECT factor, SUM(n) AS n, COUNT(*) AS k, SUM(n * pow(p - overall, 2)) / NULLIF(SUM(n) * MAX(overall) * (1 - MAX(overall)), 0) AS strength
  FROM g, (SELECT AVG(tip) AS overall FROM t) GROUP BY factor
)
SELECT factor, CAST(n AS BIGINT) AS trips, k AS groups, round(strength, 4) AS strength,
       round(1 - (1 - strength) * (n - 1) / NULLIF(n - k, 0), 4) AS adjusted_strength
FROM s
