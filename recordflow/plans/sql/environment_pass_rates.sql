-- environment pass rates (DuckDB), over the source tables as views.
SELECT environment, count(*) AS evaluations, count(*) FILTER (WHERE evaluation_status = 'PASSED')::BIGINT AS passed,
       count(*) FILTER (WHERE evaluation_status = 'FAILED')::BIGINT AS failed, count(*) FILTER (WHERE evaluation_status IS NULL)::BIGINT AS no_status,
       (100.0 * count(*) FILTER (WHERE evaluation_status = 'PASSED') / count(*))::DOUBLE AS pass_pct
FROM run_evaluations GROUP BY environment
