-- Shared definitions: typed raw table, cleaned and enriched trips, fact, dimension and both marts,
-- computed from the landed records, the calendar and the weather tables.
bad_files AS (
  SELECT DISTINCT file_path FROM landed_trips
  WHERE (trip_seconds IS NOT NULL AND (NOT regexp_full_match(trip_seconds, '-?[0-9]+') OR TRY_CAST(trip_seconds AS DECIMAL(6,0)) IS NULL))
     OR (trip_miles IS NOT NULL AND (NOT regexp_full_match(trip_miles, '-?[0-9]+(\.[0-9]{0,2})?') OR TRY_CAST(trip_miles AS DECIMAL(6,2)) IS NULL))
     OR (pickup_community_area IS NOT NULL AND (NOT regexp_full_match(pickup_community_area, '-?[0-9]+') OR TRY_CAST(pickup_community_area AS DECIMAL(4,0)) IS NULL))
     OR (dropoff_community_area IS NOT NULL AND (NOT regexp_full_match(dropoff_community_area, '-?[0-9]+') OR TRY_CAST(dropoff_community_area AS DECIMAL(4,0)) IS NULL))
     OR (fare IS NOT NULL AND (NOT regexp_full_match(fare, '-?[0-9]+(\.[0-9]{0,2})?') OR TRY_CAST(fare AS DECIMAL(6,2)) IS NULL))
     OR (tips IS NOT NULL AND (NOT regexp_full_match(tips, '-?[0-9]+(\.[0-9]{0,2})?') OR TRY_CAST(tips AS DECIMAL(6,2)) IS NULL))
     OR (tolls IS NOT NULL AND (NOT regexp_full_match(tolls, '-?[0-9]+(\.[0-9]{0,2})?') OR TRY_CAST(tolls AS DECIMAL(6,2)) IS NULL))
     OR (extras IS NOT NULL AND (NOT regexp_full_match(extras, '-?[0-9]+(\.[0-9]{0,2})?') OR TRY_CAST(extras AS DECIMAL(6,2)) IS NULL))
     OR (trip_total IS NOT NULL AND (NOT regexp_full_match(trip_total, '-?[0-9]+(\.[0-9]{0,2})?') OR TRY_CAST(trip_total AS DECIMAL(6,2)) IS NULL))
     OR (pickup_centroid_latitude IS NOT NULL AND (NOT regexp_full_match(pickup_centroid_latitude, '-?[0-9]+(\.[0-9]{0,8})?') OR TRY_CAST(pickup_centroid_latitude AS DECIMAL(11,8)) IS NULL))
     OR (pickup_centroid_longitude IS NOT NULL AND (NOT regexp_full_match(pickup_centroid_longitude, '-?[0-9]+(\.[0-9]{0,8})?') OR TRY_CAST(pickup_centroid_longitude AS DECIMAL(11,8)) IS NULL))
     OR (dropoff_centroid_latitude IS NOT NULL AND (NOT regexp_full_match(dropoff_centroid_latitude, '-?[0-9]+(\.[0-9]{0,8})?') OR TRY_CAST(dropoff_centroid_latitude AS DECIMAL(11,8)) IS NULL))
     OR (dropoff_centroid_longitude IS NOT NULL AND (NOT regexp_full_match(dropoff_centroid_longitude, '-?[0-9]+(\.[0-9]{0,8})?') OR TRY_CAST(dropoff_centroid_longitude AS DECIMAL(11,8)) IS NULL))
),
raw AS (
  SELECT trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp,
         CAST(trip_seconds AS DECIMAL(6,0)) AS trip_seconds, CAST(trip_miles AS DECIMAL(6,2)) AS trip_miles,
         CAST(pickup_community_area AS DECIMAL(4,0)) AS pickup_community_area,
         CAST(dropoff_community_area AS DECIMAL(4,0)) AS dropoff_community_area,
         CAST(fare AS DECIMAL(6,2)) AS fare, CAST(tips AS DECIMAL(6,2)) AS tips, CAST(tolls AS DECIMAL(6,2)) AS tolls,
         CAST(extras AS DECIMAL(6,2)) AS extras, CAST(trip_total AS DECIMAL(6,2)) AS trip_total,
         payment_type, company,
         CAST(pickup_centroid_latitude AS DECIMAL(11,8)) AS pickup_centroid_latitude,
         CAST(pickup_centroid_longitude AS DECIMAL(11,8)) AS pickup_centroid_longitude,
         pickup_centroid_location,
         CAST(dropoff_centroid_latitude AS DECIMAL(11,8)) AS dropoff_centroid_latitude,
         CAST(dropoff_centroid_longitude AS DECIMAL(11,8)) AS dropoff_centroid_longitude,
         dropoff_centroid_location, pickup_census_tract, dropoff_census_tract,
         file_path, landed_at
  FROM landed_trips WHERE file_path NOT IN (SELECT file_path FROM bad_files)
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(trip_start_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(substr(trip_start_timestamp, 1, 19) AS TIMESTAMP) END AS st,
    CASE WHEN regexp_matches(trip_end_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(substr(trip_end_timestamp, 1, 19) AS TIMESTAMP) END AS et
  FROM raw
),
clean AS (
  SELECT trip_id, taxi_id, CAST(st AS DATE) AS trip_date, st AS trip_start_timestamp, et AS trip_end_timestamp,
         trip_seconds AS trip_duration_secs, trip_miles AS trip_distance_miles,
         COALESCE(pickup_community_area, CAST(-1 AS DECIMAL(4,0))) AS pickup_community_area,
         COALESCE(dropoff_community_area, CAST(-1 AS DECIMAL(4,0))) AS dropoff_community_area,
         fare AS fare_amount, tips AS tips_amount, tolls AS tolls_amount, extras AS extras_amount,
         trip_total AS total_amount, payment_type,
         CASE WHEN company = 'Taxicab Insurance Agency Llc' THEN 'Taxicab Insurance Agency, LLC'
              WHEN company = 'Top Cab' THEN 'Top Cab Affiliation' ELSE company END AS company,
         pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
         file_path, landed_at
  FROM parsed
),
enh AS (
  SELECT *,
    CAST(trip_distance_miles * 1.6 AS DECIMAL(9,3)) AS trip_distance_km,
    CAST(ROUND(CAST(trip_duration_secs AS DOUBLE) / 60, 2) AS DECIMAL(9,2)) AS trip_duration_mins,
    CAST(total_amount - tips_amount AS DECIMAL(7,2)) AS total_revenue_exc_tips,
    CASE WHEN tips_amount > 0 THEN 1 ELSE 0 END AS has_tip,
    CASE WHEN extras_amount > 0 THEN 1 ELSE 0 END AS has_extras,
    CASE WHEN trip_distance_miles < 4 THEN 1 ELSE 0 END AS is_short_trip
  FROM clean
),
fact AS (
  SELECT trip_id, taxi_id, trip_date, trip_start_timestamp, trip_end_timestamp,
         pickup_community_area, dropoff_community_area, payment_type,
         pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
         has_tip, has_extras, is_short_trip, trip_duration_secs, trip_duration_mins, trip_distance_miles,
         trip_distance_km, fare_amount, tips_amount, tolls_amount, extras_amount, total_amount, total_revenue_exc_tips
  FROM enh
),
dim AS (SELECT DISTINCT taxi_id, company FROM enh),
cal AS (
  SELECT date, CAST(yearnum AS VARCHAR) AS year, monthshortname AS month, CAST(monthnum AS INTEGER) AS month_num,
         dayname AS day FROM calendar_days
),
wx AS (SELECT datetime AS date, CAST(tempmax AS DOUBLE) AS hi, CAST(tempmin AS DOUBLE) AS lo FROM weather_days),
core_agg AS (
  SELECT trip_date AS date, payment_type, COUNT(taxi_id) AS trip_count,
         CAST(SUM(trip_distance_km) AS DECIMAL(19,3)) AS total_trip_distance_km,
         CAST(SUM(trip_duration_mins) AS DECIMAL(19,2)) AS trip_duration_mins,
         CAST(SUM(fare_amount) AS DECIMAL(16,2)) AS fares_amount,
         CAST(SUM(tips_amount) AS DECIMAL(16,2)) AS tips_amount,
         CAST(SUM(total_revenue_exc_tips) AS DECIMAL(17,2)) AS total_revenue_exc_tip
  FROM fact GROUP BY trip_date, payment_type
),
core AS (
  SELECT c.year, c.month, c.month_num, c.day, a.date, a.payment_type, a.trip_count, a.total_trip_distance_km,
         a.trip_duration_mins, a.fares_amount, a.tips_amount, a.total_revenue_exc_tip,
         w.hi AS weather_daily_temp_high, w.lo AS weather_daily_temp_low
  FROM core_agg a LEFT JOIN cal c ON a.date = c.date LEFT JOIN wx w ON a.date = w.date
),
det_agg AS (
  SELECT trip_date AS date, payment_type, taxi_id, pickup_community_area, dropoff_community_area, is_short_trip, has_tip,
         COUNT(taxi_id) AS trip_count,
         CAST(SUM(trip_distance_km) AS DECIMAL(19,3)) AS total_trip_distance_km,
         CAST(SUM(trip_duration_mins) AS DECIMAL(19,2)) AS trip_duration_mins,
         CAST(SUM(fare_amount) AS DECIMAL(16,2)) AS fares_amount,
         CAST(SUM(tips_amount) AS DECIMAL(16,2)) AS tips_amount,
         CAST(SUM(total_revenue_exc_tips) AS DECIMAL(17,2)) AS total_revenue_exc_tip
  FROM fact GROUP BY trip_date, payment_type, taxi_id, pickup_community_area, dropoff_community_area, is_short_trip, has_tip
),
detailed AS (
  SELECT c.year, c.month, c.month_num, c.day, a.date, a.payment_type, a.taxi_id, a.pickup_community_area,
         a.dropoff_community_area, a.is_short_trip, a.has_tip, a.trip_count, a.total_trip_distance_km,
         a.trip_duration_mins, a.fares_amount, a.tips_amount, a.total_revenue_exc_tip, d.company,
         w.hi AS weather_daily_temp_high, w.lo AS weather_daily_temp_low
  FROM det_agg a LEFT JOIN dim d ON a.taxi_id = d.taxi_id LEFT JOIN cal c ON a.date = c.date
       LEFT JOIN wx w ON a.date = w.date
),
det183 AS (SELECT * FROM detailed WHERE date BETWEEN DATE '2022-08-30' AND DATE '2023-02-28'),
det90 AS (SELECT * FROM detailed WHERE date BETWEEN DATE '2022-12-01' AND DATE '2023-02-28'),
core90 AS (SELECT * FROM core WHERE date BETWEEN DATE '2022-12-01' AND DATE '2023-02-28'),
core183 AS (SELECT * FROM core WHERE date BETWEEN DATE '2022-08-30' AND DATE '2023-02-28'),
tdu AS (
  SELECT company, taxi_id, date, trip_count, total_revenue_exc_tip, trip_duration_mins,
         round_even((trip_duration_mins / 1440) * 100 * 10, 0) / 10 AS utilization_rate
  FROM (
    SELECT company, taxi_id, date, CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count,
           COALESCE(CAST(SUM(total_revenue_exc_tip) AS DOUBLE), 0.0) AS total_revenue_exc_tip,
           COALESCE(CAST(SUM(trip_duration_mins) AS DOUBLE), 0.0) AS trip_duration_mins
    FROM det90 WHERE company IS NOT NULL AND taxi_id IS NOT NULL AND date IS NOT NULL
    GROUP BY company, taxi_id, date)
),
tmu AS (
  SELECT company, taxi_id, COUNT(*) AS days, CAST(SUM(trip_count) AS BIGINT) AS trip_count,
         round_even(CAST(SUM(CAST(round_even(utilization_rate * 10, 0) AS BIGINT)) AS DOUBLE) / COUNT(*), 0) / 10 AS utilization_rate
  FROM tdu GROUP BY company, taxi_id
),
cdr AS (
  SELECT t.company, t.taxi_id, t.utilization_rate, t.trip_count, s.trip_count_sum,
         CAST(DENSE_RANK() OVER (ORDER BY s.trip_count_sum DESC) AS INTEGER) AS dense_rank
  FROM tmu t JOIN (SELECT company, CAST(SUM(trip_count) AS BIGINT) AS trip_count_sum FROM tmu GROUP BY company) s
    ON t.company = s.company
),
company_all AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY trip_count DESC, company) AS INTEGER) AS rank, company, trip_count,
         share_of_trips_perc,
         CAST(SUM(CAST(round_even(share_of_trips_perc * 10, 0) AS BIGINT)) OVER (ORDER BY trip_count DESC, company
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 10 AS cumulative_share_of_trips_perc,
         round_even(rev / NULLIF(CAST(trip_count AS DOUBLE), 0) * 100, 0) / 100 AS avg_revenue_per_trip,
         round_even(km / NULLIF(CAST(trip_count AS DOUBLE), 0) * 10, 0) / 10 AS avg_trip_distance_km
  FROM (
    SELECT company, trip_count, rev, km,
           round_even(CAST(trip_count AS DOUBLE) / NULLIF(CAST(SUM(trip_count) OVER () AS DOUBLE), 0) * 100 * 10, 0) / 10
             AS share_of_trips_perc
    FROM (SELECT company, CAST(COALESCE(SUM(trip_count), 0) AS BIGINT) AS trip_count,
                 COALESCE(CAST(SUM(total_revenue_exc_tip) AS DOUBLE), 0.0) AS rev,
                 COALESCE(CAST(SUM(total_trip_distance_km) AS DOUBLE), 0.0) AS km
          FROM det183 WHERE company IS NOT NULL GROUP BY company))
),
rounds AS (
  SELECT rnd,
         MAX(k) OVER (ORDER BY rnd ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_key,
         ROW_NUMBER() OVER (ORDER BY rnd) = 1 AS first_round
  FROM (SELECT CAST(floor(epoch(landed_at) / 3600) AS BIGINT) AS rnd,
               MAX(CASE WHEN trip_start_timestamp IS NOT NULL
                        THEN [strftime(trip_start_timestamp, '%Y-%m-%d %H:%M:%S'), trip_id] END) AS k
        FROM enh GROUP BY 1)
),
flagged AS (
  SELECT e.*, r.rnd,
         r.first_round OR (e.trip_start_timestamp IS NOT NULL AND (r.prior_key IS NULL
           OR [strftime(e.trip_start_timestamp, '%Y-%m-%d %H:%M:%S'), e.trip_id] > r.prior_key)) AS appended
  FROM (SELECT *, CAST(floor(epoch(landed_at) / 3600) AS BIGINT) AS rnd FROM enh) e JOIN rounds r ON e.rnd = r.rnd
),
inc_fact AS (
  SELECT trip_id, taxi_id, trip_date, trip_start_timestamp, trip_end_timestamp,
         pickup_community_area, dropoff_community_area, payment_type,
         pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
         has_tip, has_extras, is_short_trip, trip_duration_secs, trip_duration_mins, trip_distance_miles,
         trip_distance_km, fare_amount, tips_amount, tolls_amount, extras_amount, total_amount, total_revenue_exc_tips
  FROM flagged WHERE appended
)
