-- etl extract (DuckDB), over the source tables as views.
SELECT customer_id, customer_name, email, phone, amount, created_at, batch_id,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       TIMESTAMP '2026-08-01 00:00:00' AS extraction_timestamp,
       'sample_dataset' AS source_system, 'dev' AS environment
FROM customer_records
