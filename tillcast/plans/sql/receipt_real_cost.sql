SELECT receipt_id, total_cost, discount, real_total_cost FROM receipt_facts
