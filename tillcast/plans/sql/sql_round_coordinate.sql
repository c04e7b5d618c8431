SELECT lat, lng, wthr_date, cell_lat AS rounded_lat, cell_lng AS rounded_lng FROM reading_facts
