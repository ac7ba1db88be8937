-- threshold sweep (DuckDB): class-1 precision and recall per run at thresholds 0.1 .. 0.9.
WITH counted AS (
  SELECT run_id, label, score FROM test_predictions WHERE label IS NOT NULL AND score IS NOT NULL
), thresholds AS (
  SELECT DISTINCT run_id, t.k FROM counted, range(1, 10) AS t(k)
), swept AS (
  SELECT h.run_id, h.k,
         count(*) FILTER (WHERE c.label = 1 AND floor(c.score * 10 + 1e-9) >= h.k) AS tp,
         count(*) FILTER (WHERE c.label = 0 AND floor(c.score * 10 + 1e-9) >= h.k) AS fp,
         count(*) FILTER (WHERE c.label = 1) AS positives
  FROM thresholds h JOIN counted c ON c.run_id = h.run_id
  GROUP BY h.run_id, h.k
)
SELECT run_id, (k / 10.0)::DOUBLE AS threshold, tp AS true_positives, fp AS false_positives,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END::DOUBLE AS "precision",
       CASE WHEN positives > 0 THEN tp / positives END::DOUBLE AS recall
FROM swept
