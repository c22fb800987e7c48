SELECT trip_id, taxi_id, trip_date, trip_start_timestamp, trip_end_timestamp, trip_duration_secs, trip_distance_miles,
       pickup_community_area, dropoff_community_area, fare_amount, tips_amount, tolls_amount, extras_amount,
       total_amount, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude,
       dropoff_centroid_latitude, dropoff_centroid_longitude
FROM clean
