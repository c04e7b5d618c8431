SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city,
       cell_lat AS lat, cell_lng AS lng, receipt_id, date_time, total_cost, discount
FROM receipt_facts
