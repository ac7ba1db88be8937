-- classification metrics (DuckDB), over the source tables as views.
WITH cells AS (
  SELECT run_id, label AS actual, prediction AS predicted, count(*) AS n
  FROM test_predictions WHERE label IS NOT NULL GROUP BY ALL
), sides AS (
  SELECT run_id, actual AS cls, n AS support, 0 AS predicted_n, CASE WHEN actual = predicted THEN n ELSE 0 END AS tp FROM cells
  UNION ALL
  SELECT run_id, predicted AS cls, 0 AS support, n AS predicted_n, 0 AS tp FROM cells
), per_class AS (
  SELECT run_id, cls, sum(support)::DOUBLE AS support, sum(predicted_n)::DOUBLE AS predicted_n, sum(tp)::DOUBLE AS tp
  FROM sides GROUP BY run_id, cls
), pr AS (
  SELECT *, CASE WHEN predicted_n > 0 THEN tp / predicted_n ELSE 0 END AS p,
            CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r
  FROM per_class
), f AS (
  SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM pr
)
SELECT run_id, sum(support)::BIGINT AS "rows", sum(tp) / sum(support) AS accuracy,
       sum(p * support) / sum(support) AS weighted_precision, sum(r * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM f GROUP BY run_id HAVING sum(support) > 0
