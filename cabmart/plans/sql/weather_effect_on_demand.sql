WITH newest AS (
  SELECT * FROM enh QUALIFY ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY landed_at DESC, file_path DESC) = 1
),
d AS (
  SELECT trip_date, trips, 100.0::DOUBLE * trips / AVG(trips) OVER (PARTITION BY year(trip_date), month(trip_date), dayofweek(trip_date)) AS idx
  FROM (SELECT trip_date, COUNT(*) AS trips FROM newest WHERE trip_date <= DATE '2023-02-28' GROUP BY trip_date)
),
w AS (SELECT CAST(datetime AS DATE) AS trip_date, MAX(tempmax) AS high, MAX(precip) > 0 AS wet FROM weather_days GROUP BY 1)
SELECT CAST(floor(high / 10) * 10 AS INTEGER) AS temp_from, wet, COUNT(*) AS days, AVG(trips) AS avg_trips, AVG(idx) AS demand_index
FROM d JOIN w USING (trip_date) WHERE high IS NOT NULL AND wet IS NOT NULL
GROUP BY 1, 2
