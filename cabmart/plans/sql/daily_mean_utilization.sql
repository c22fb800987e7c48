SELECT date, round_even(CAST(SUM(CAST(round_even(utilization_rate * 10, 0) AS BIGINT)) AS DOUBLE) / COUNT(*), 0) / 10
         AS utilization_rate
FROM tdu GROUP BY date
