, counted AS (SELECT brand AS raw_brand, count(*) AS n_lines FROM all_lines WHERE brand IS NOT NULL GROUP BY ALL),
trimmed AS (
  SELECT raw_brand, n_lines,
         regexp_replace(raw_brand, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS text
  FROM counted
),
texts AS (SELECT lower(text) AS brand_key, text, sum(n_lines) AS n_lines FROM trimmed GROUP BY ALL),
chosen AS (
  SELECT brand_key, text AS brand FROM texts
  QUALIFY row_number() OVER (PARTITION BY brand_key ORDER BY n_lines DESC, text) = 1
),
facts AS (
  SELECT source, file_id, period, brand AS raw_brand, model, sales FROM monthly_facts
  UNION ALL SELECT source, file_id, period, brand, model, sales FROM weekly_facts
)
SELECT f.source, f.file_id, f.period, f.raw_brand, c.brand, f.model, f.sales
FROM facts f LEFT JOIN trimmed t ON t.raw_brand = f.raw_brand LEFT JOIN chosen c ON c.brand_key = lower(t.text)
