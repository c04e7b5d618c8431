SELECT receipt_id, total_cost, items_count FROM receipt_facts
