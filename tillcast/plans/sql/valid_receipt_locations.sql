SELECT * FROM receipts WHERE lat IS NOT NULL AND lng IS NOT NULL
