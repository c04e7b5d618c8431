SELECT cell_lat AS lat, cell_lng AS lng, count(*) AS estimated_rows
FROM receipt_facts WHERE cell_lat IS NOT NULL AND cell_lng IS NOT NULL GROUP BY 1, 2
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
