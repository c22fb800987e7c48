SELECT model, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'dim_taxis' AS model, 'taxi_id' AS column_name, COUNT(*) FILTER (WHERE taxi_id IS NULL) AS failures FROM dim
  UNION ALL SELECT 'dim_taxis', 'company', COUNT(*) FILTER (WHERE company IS NULL) FROM dim
  UNION ALL SELECT 'fct_taxi_trips', 'trip_id', COUNT(*) FILTER (WHERE trip_id IS NULL) FROM fact
  UNION ALL SELECT 'fct_taxi_trips', 'taxi_id', COUNT(*) FILTER (WHERE taxi_id IS NULL) FROM fact)
