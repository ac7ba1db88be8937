-- batch score drift (DuckDB): distance of the score distributions of consecutive scoring runs of a model.
WITH counted AS (
  SELECT r.run_id, r.scored_at, s.scoring_id, s.score
  FROM batch_scores s JOIN scoring_runs r USING (scoring_id)
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)
), totals AS (
  SELECT run_id, scored_at, scoring_id, count(*) AS scores, avg(score) AS mean_score FROM counted GROUP BY ALL
), pairs AS (
  SELECT run_id, scoring_id, lag(scoring_id) OVER w AS previous_scoring_id, scored_at, scores,
         lag(scores) OVER w AS previous_scores, mean_score, lag(mean_score) OVER w AS previous_mean_score
  FROM totals
  WINDOW w AS (PARTITION BY run_id ORDER BY scored_at, scoring_id)
), points AS (
  SELECT p.scoring_id, c.score, count(*) FILTER (WHERE c.scoring_id = p.scoring_id) AS now,
         count(*) FILTER (WHERE c.scoring_id = p.previous_scoring_id) AS before
  FROM pairs p JOIN counted c ON c.scoring_id IN (p.scoring_id, p.previous_scoring_id)
  GROUP BY ALL
), upto AS (
  SELECT scoring_id, sum(now) OVER w AS now, sum(before) OVER w AS before
  FROM points WINDOW w AS (PARTITION BY scoring_id ORDER BY score)
)
SELECT p.run_id, p.scoring_id, p.previous_scoring_id, p.scored_at AT TIME ZONE 'UTC' AS scored_at, p.scores,
       p.previous_scores, p.mean_score, p.previous_mean_score,
       max(abs(u.now / p.scores - u.before / p.previous_scores)) AS max_gap
FROM pairs p JOIN upto u USING (scoring_id)
WHERE p.previous_scoring_id IS NOT NULL
GROUP BY ALL
