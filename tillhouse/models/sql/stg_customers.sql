SELECT * EXCLUDE (_loaded_at, in_snapshot) FROM cleaned_customer_rows WHERE in_snapshot
