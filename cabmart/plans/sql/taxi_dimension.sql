SELECT taxi_id, company FROM dim
