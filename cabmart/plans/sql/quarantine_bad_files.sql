SELECT l.file_path, l.records, COALESCE(b.n, 0) AS invalid_values, COALESCE(b.n, 0) = 0 AS loadable
FROM (SELECT file_path, COUNT(*) AS records FROM landed_trips GROUP BY file_path) l
LEFT JOIN (
  SELECT file_path, COUNT(*) AS n FROM (
    UNPIVOT (SELECT file_path, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips,
                    tolls, extras, trip_total, pickup_centroid_latitude, pickup_centroid_longitude,
                    dropoff_centroid_latitude, dropoff_centroid_longitude FROM landed_trips)
    ON trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
       pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude
    INTO NAME column_name VALUE value)
  WHERE CASE
    WHEN column_name IN ('trip_seconds') THEN NOT regexp_full_match(value, '-?[0-9]+') OR TRY_CAST(value AS DECIMAL(6,0)) IS NULL
    WHEN column_name IN ('pickup_community_area', 'dropoff_community_area')
      THEN NOT regexp_full_match(value, '-?[0-9]+') OR TRY_CAST(value AS DECIMAL(4,0)) IS NULL
    WHEN column_name IN ('pickup_centroid_latitude', 'pickup_centroid_longitude', 'dropoff_centroid_latitude', 'dropoff_centroid_longitude')
      THEN NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]{0,8})?') OR TRY_CAST(value AS DECIMAL(11,8)) IS NULL
    ELSE NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]{0,2})?') OR TRY_CAST(value AS DECIMAL(6,2)) IS NULL END
  GROUP BY file_path) b ON l.file_path = b.file_path
