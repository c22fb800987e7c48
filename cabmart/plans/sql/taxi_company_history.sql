WITH newest AS (
  SELECT * FROM enh QUALIFY ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY landed_at DESC, file_path DESC) = 1
),
t AS (
  SELECT taxi_id, trip_id, company, trip_start_timestamp AS s,
         LAG(company) OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_id) IS DISTINCT FROM company AS begins
  FROM newest WHERE taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL AND company IS NOT NULL
),
p AS (SELECT *, SUM(CASE WHEN begins THEN 1 ELSE 0 END) OVER (PARTITION BY taxi_id ORDER BY s, trip_id ROWS UNBOUNDED PRECEDING) AS n FROM t)
SELECT taxi_id, CAST(n AS BIGINT) AS period_no, MIN(company) AS company, MIN(s) AS valid_from,
       LEAD(MIN(s)) OVER (PARTITION BY taxi_id ORDER BY n) AS valid_to, COUNT(*) AS trips
FROM p GROUP BY taxi_id, n
