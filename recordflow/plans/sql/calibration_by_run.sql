-- calibration by run (DuckDB): reliability table per run and tenth of the score range.
SELECT run_id, CAST(least(greatest(floor(score * 10), 0), 9) AS INTEGER) AS bin,
       (least(greatest(floor(score * 10), 0), 9) / 10.0)::DOUBLE AS bin_low,
       count(*) AS "rows", avg(score) AS mean_score, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_rate
FROM test_predictions
WHERE label IS NOT NULL AND score IS NOT NULL
GROUP BY run_id, 2, 3
