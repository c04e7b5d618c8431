SELECT file_name, line_no, CASE
           WHEN len(fields) != len(names) THEN 'field_count'
           WHEN fields[list_position(names, 'lat')] IS NULL
               OR fields[list_position(names, 'lng')] IS NULL THEN 'missing_location'
           WHEN list_bool_or([fields[list_position(names, name)] IS NOT NULL
               AND numbers[list_position(names, name)] IS NULL
               FOR name IN ['lat', 'lng', 'total_cost', 'discount']]) THEN 'bad_number'
           WHEN moments[list_position(names, 'date_time')] IS NULL THEN 'bad_date'
       END AS reason, line_text
FROM data_lines WHERE source = 'receipts' AND reason IS NOT NULL
