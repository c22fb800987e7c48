SELECT trip_date AS date, taxi_id, COUNT(taxi_id) AS trip_count,
       CAST(SUM(trip_distance_km) AS DECIMAL(19,3)) AS total_trip_distance_km,
       CAST(SUM(trip_duration_mins) AS DECIMAL(19,2)) AS trip_duration_mins,
       CAST(SUM(fare_amount) AS DECIMAL(16,2)) AS fares_amount,
       CAST(SUM(tips_amount) AS DECIMAL(16,2)) AS tips_amount,
       CAST(SUM(total_revenue_exc_tips) AS DECIMAL(17,2)) AS total_revenue_exc_tip
FROM fact GROUP BY trip_date, taxi_id
