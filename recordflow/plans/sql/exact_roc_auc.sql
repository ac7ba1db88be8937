-- exact roc auc (DuckDB), over the source tables as views.
WITH s AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM test_predictions WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY ALL
), b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
)
SELECT run_id, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END::DOUBLE AS auc
FROM b GROUP BY run_id
