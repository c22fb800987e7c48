SELECT pickup_community_area, company, trips, area_trips,
       round_even(CAST(trips AS DOUBLE) / CAST(area_trips AS DOUBLE) * 100 * 10, 0) / 10 AS share_perc
FROM (SELECT pickup_community_area, company, trips, SUM(trips) OVER (PARTITION BY pickup_community_area) AS area_trips,
             ROW_NUMBER() OVER (PARTITION BY pickup_community_area ORDER BY trips DESC, company) AS rn
      FROM (SELECT pickup_community_area, company, COUNT(*) AS trips FROM enh WHERE company IS NOT NULL
            GROUP BY pickup_community_area, company))
WHERE rn = 1
