WITH runs AS (SELECT DISTINCT ON (run_id) * FROM collector_runs)
SELECT source, CAST(started_at AS DATE) AS day, count(*) AS n_runs,
       count(*) FILTER (WHERE exit_code IS NULL OR exit_code <> 0) AS n_failed
FROM runs GROUP BY ALL
