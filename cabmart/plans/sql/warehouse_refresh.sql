WITH o AS (SELECT * FROM enh WHERE landed_at < TIMESTAMPTZ '2023-04-04 00:00:00+00'),
old_dim AS (SELECT DISTINCT taxi_id, company FROM o),
w AS (SELECT CAST(datetime AS DATE) AS trip_date, COUNT(*) AS weather FROM weather_days GROUP BY 1),
c AS (SELECT taxi_id, COUNT(*) AS companies FROM old_dim GROUP BY taxi_id),
keys AS (SELECT DISTINCT trip_date, payment_type, taxi_id, pickup_community_area, dropoff_community_area, is_short_trip, has_tip FROM o)
SELECT 'raw_taxi_trips' AS table_name, (SELECT COUNT(*) FROM o) AS rows_before, (SELECT COUNT(*) FROM raw) AS rows_after
UNION ALL SELECT 'fct_taxi_trips', (SELECT COUNT(*) FROM o), (SELECT COUNT(*) FROM fact)
UNION ALL SELECT 'dim_taxis', (SELECT COUNT(*) FROM old_dim), (SELECT COUNT(*) FROM dim)
UNION ALL SELECT 'mart_core_metrics',
  (SELECT CAST(SUM(COALESCE(weather, 1)) AS BIGINT) FROM (SELECT DISTINCT trip_date, payment_type FROM o) LEFT JOIN w USING (trip_date)), (SELECT COUNT(*) FROM core)
UNION ALL SELECT 'mart_detailed_metrics',
  (SELECT CAST(SUM(COALESCE(weather, 1) * COALESCE(companies, 1)) AS BIGINT) FROM keys LEFT JOIN w USING (trip_date) LEFT JOIN c USING (taxi_id)), (SELECT COUNT(*) FROM detailed)
