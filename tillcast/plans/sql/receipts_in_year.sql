SELECT *, date_time::DATE AS date FROM receipts WHERE year(date_time) = 2022
