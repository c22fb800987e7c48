SELECT CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, pickup_community_area, company, COUNT(*) AS trips,
       COUNT(trip_duration_mins) AS timed_trips,
       round_even(CAST(SUM(trip_duration_mins) AS DOUBLE) / NULLIF(CAST(COUNT(trip_duration_mins) AS DOUBLE), 0) * 100, 0) / 100
         AS avg_trip_duration_mins
FROM enh WHERE trip_start_timestamp IS NOT NULL AND company IS NOT NULL
GROUP BY hour(trip_start_timestamp), pickup_community_area, company
