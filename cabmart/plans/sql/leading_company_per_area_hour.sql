SELECT pickup_community_area, hour, company, trips, area_hour_trips,
       round_even(CAST(trips AS DOUBLE) / CAST(area_hour_trips AS DOUBLE) * 100 * 10, 0) / 10 AS share_perc
FROM (SELECT pickup_community_area, hour, company, trips,
             SUM(trips) OVER (PARTITION BY pickup_community_area, hour) AS area_hour_trips,
             ROW_NUMBER() OVER (PARTITION BY pickup_community_area, hour ORDER BY trips DESC, company) AS rn
      FROM (SELECT pickup_community_area, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, company, COUNT(*) AS trips
            FROM enh WHERE company IS NOT NULL AND trip_start_timestamp IS NOT NULL
            GROUP BY pickup_community_area, hour(trip_start_timestamp), company))
WHERE rn = 1
