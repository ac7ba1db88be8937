-- confusion matrix (DuckDB), over the source tables as views.
WITH cells AS (
  SELECT run_id, label AS actual, prediction AS predicted, count(*) AS n
  FROM test_predictions WHERE label IS NOT NULL GROUP BY ALL
), classes AS (
  SELECT run_id, actual AS cls FROM cells UNION SELECT run_id, predicted AS cls FROM cells
), matrix AS (
  SELECT a.run_id, a.cls AS actual, p.cls AS predicted, coalesce(c.n, 0)::BIGINT AS n
  FROM classes a JOIN classes p ON a.run_id = p.run_id
  LEFT JOIN cells c ON c.run_id = a.run_id AND c.actual = a.cls AND c.predicted = p.cls
)
SELECT run_id, actual, predicted, n FROM matrix
