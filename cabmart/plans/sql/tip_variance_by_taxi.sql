SELECT taxi_id, COUNT(*) AS trips, COUNT(tips_amount) AS tip_values, AVG(CAST(tips_amount AS DOUBLE)) AS tip_mean,
       VAR_SAMP(CAST(tips_amount AS DOUBLE)) AS tip_var_samp
FROM fact WHERE taxi_id IS NOT NULL GROUP BY taxi_id
