SELECT * FROM delivered_receipts
