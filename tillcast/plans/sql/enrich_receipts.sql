SELECT * EXCLUDE (items_count, real_total_cost, order_size) FROM receipt_reading_pairs
