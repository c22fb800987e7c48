SELECT dayname(trip_start_timestamp) AS day, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, COUNT(*) AS trips,
       round_even(CAST(SUM(trip_duration_mins) AS DOUBLE) / NULLIF(CAST(COUNT(trip_duration_mins) AS DOUBLE), 0) * 100, 0) / 100
         AS avg_trip_duration_mins,
       round_even(CAST(SUM(fare_amount) AS DOUBLE) / NULLIF(CAST(COUNT(fare_amount) AS DOUBLE), 0) * 100, 0) / 100 AS avg_fare
FROM fact WHERE trip_start_timestamp IS NOT NULL
GROUP BY dayname(trip_start_timestamp), hour(trip_start_timestamp)
