SELECT pickup_community_area, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, COUNT(*) AS trips
FROM fact WHERE trip_start_timestamp IS NOT NULL GROUP BY pickup_community_area, hour(trip_start_timestamp)
