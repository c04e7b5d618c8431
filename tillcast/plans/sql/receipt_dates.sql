SELECT *, date_time::DATE AS date FROM receipts
