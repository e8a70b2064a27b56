, listed AS (
  SELECT source, file_id, periods, unnest(periods) AS period, collected_at, landed_at
  FROM checked WHERE error IS NULL AND grain = 'weekly'
),
newest AS (
  SELECT * FROM listed
  QUALIFY row_number() OVER (PARTITION BY source, period ORDER BY collected_at DESC, landed_at DESC, file_id DESC) = 1
),
kept AS (
  SELECT n.source, n.file_id, n.period, l.brand, l.model, l.price, l.cells[list_position(n.periods, n.period)] AS cell
  FROM newest n JOIN weekly_lines l ON l.file_id = n.file_id
)
SELECT source, file_id, period, brand, model, price, CAST(weekofyear(period) AS INTEGER) AS iso_week,
       CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN CAST(trim(cell) AS DOUBLE) ELSE 0.0 END AS sales
FROM kept
