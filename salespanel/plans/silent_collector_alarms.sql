WITH span AS (SELECT min(started_at) AS first, max(started_at) AS last FROM collector_runs),
marks AS (
  SELECT s.source, span.first AS moment FROM sources s, span WHERE s.enabled
  UNION
  SELECT r.source, r.started_at FROM collector_runs r JOIN sources s ON s.source = r.source AND s.enabled
  WHERE r.exit_code = 0
),
followed AS (SELECT source, moment, lead(moment) OVER (PARTITION BY source ORDER BY moment) AS next FROM marks)
SELECT source, moment AS silent_since, moment + INTERVAL 31 DAY AS alarm_at, next AS resumed_at
FROM followed, span WHERE coalesce(next, span.last) - moment > INTERVAL 31 DAY
