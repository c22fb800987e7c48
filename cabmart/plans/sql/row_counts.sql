SELECT 'landed_trips' AS relation, (SELECT COUNT(*) FROM landed_trips) AS rows
UNION ALL SELECT 'raw_taxi_trips', (SELECT COUNT(*) FROM raw)
UNION ALL SELECT 'fct_taxi_trips', (SELECT COUNT(*) FROM fact)
UNION ALL SELECT 'fct_taxi_trips_incremental', (SELECT COUNT(*) FROM inc_fact)
UNION ALL SELECT 'dim_taxis', (SELECT COUNT(*) FROM dim)
UNION ALL SELECT 'mart_core_metrics', (SELECT COUNT(*) FROM core)
UNION ALL SELECT 'mart_detailed_metrics', (SELECT COUNT(*) FROM detailed)
