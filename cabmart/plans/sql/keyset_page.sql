SELECT ROW_NUMBER() OVER (ORDER BY trip_start_timestamp, trip_id) AS position, trip_start_timestamp, trip_id
FROM (SELECT DISTINCT trip_start_timestamp, trip_id FROM landed_trips
      WHERE trip_start_timestamp > '2022-01-01T00:00:00.000'
         OR (trip_start_timestamp = '2022-01-01T00:00:00.000' AND trip_id > 'aaaaaaaaaa')
      ORDER BY trip_start_timestamp, trip_id LIMIT 50000)
