SELECT * EXCLUDE (most_popular_order_type) FROM report
