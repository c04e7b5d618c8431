SELECT receipt_id, items_count, order_size FROM receipt_facts
