SELECT company, taxi_id, utilization_rate FROM cdr WHERE dense_rank <= 10
