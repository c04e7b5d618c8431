SELECT receipt_id, total_cost, items_count, order_size FROM receipt_facts
