-- compact customer table (DuckDB), over the source tables as views.
SELECT customer_id, customer_name, email, phone, amount, created_at, batch_id,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM customer_records
