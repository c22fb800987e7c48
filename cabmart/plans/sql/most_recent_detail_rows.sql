SELECT * FROM detailed
ORDER BY date DESC NULLS LAST, payment_type NULLS FIRST, taxi_id NULLS FIRST, pickup_community_area NULLS FIRST,
         dropoff_community_area NULLS FIRST, is_short_trip NULLS FIRST, has_tip NULLS FIRST, company NULLS FIRST
LIMIT 3000000
