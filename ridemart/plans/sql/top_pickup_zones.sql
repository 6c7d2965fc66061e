SELECT pickup_location_id, total_trips FROM ranked_zones WHERE zone_rank <= 50
