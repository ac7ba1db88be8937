-- accuracy gate (DuckDB), over the source tables as views.
SELECT run_id, count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy, 0.75::DOUBLE AS threshold,
       CASE WHEN count(*) FILTER (WHERE label = prediction) / count(*) >= 0.75 THEN 'PASSED' ELSE 'FAILED' END AS status
FROM test_predictions WHERE label IS NOT NULL GROUP BY run_id
