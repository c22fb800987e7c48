SELECT s.trip_id, s.trip_start_timestamp, s.file_path, s.landed_at,
       CASE WHEN s.trip_start_timestamp IS NULL THEN 'no_start'
            WHEN EXISTS (SELECT 1 FROM flagged a WHERE a.appended AND a.trip_id = s.trip_id AND a.rnd <= s.rnd) THEN 'repeat'
            ELSE 'late' END AS kind
FROM flagged s WHERE NOT s.appended
