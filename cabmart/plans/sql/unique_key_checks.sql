SELECT check_name, failures, failures = 0 AS passed FROM (
  SELECT 'fct_taxi_trips.trip_id unique' AS check_name,
         (SELECT COUNT(*) FROM (SELECT trip_id FROM fact GROUP BY trip_id HAVING COUNT(*) > 1)) AS failures
  UNION ALL
  SELECT 'fct_taxi_trips.taxi_id in dim_taxis',
         (SELECT COUNT(*) FROM fact f WHERE f.taxi_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.taxi_id = f.taxi_id)))
