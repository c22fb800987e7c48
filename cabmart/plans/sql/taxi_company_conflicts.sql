SELECT taxi_id, COUNT(*) AS company_rows,
       list_sort(list_distinct(list(company) FILTER (WHERE company IS NOT NULL))) AS companies
FROM dim WHERE taxi_id IS NOT NULL GROUP BY taxi_id HAVING COUNT(*) > 1
