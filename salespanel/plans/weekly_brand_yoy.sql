, listed AS (
  SELECT source, file_id, periods, unnest(periods) AS period, collected_at, landed_at
  FROM checked WHERE error IS NULL AND grain = 'weekly'
),
newest AS (
  SELECT * FROM listed
  QUALIFY row_number() OVER (PARTITION BY source, period ORDER BY collected_at DESC, landed_at DESC, file_id DESC) = 1
),
cells AS (
  SELECT n.source, l.brand, n.period, l.cells[list_position(n.periods, n.period)] AS cell
  FROM newest n JOIN weekly_lines l ON l.file_id = n.file_id WHERE l.brand IS NOT NULL
),
totals AS (
  SELECT source, brand, period, CAST(isoyear(period) AS INTEGER) AS iso_year, CAST(weekofyear(period) AS INTEGER) AS iso_week,
         sum(CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN CAST(trim(cell) AS DOUBLE) ELSE 0.0 END) AS sales
  FROM cells GROUP BY source, brand, period
),
before AS (SELECT source, brand, iso_year, iso_week, sum(sales) AS prior_sales FROM totals GROUP BY ALL)
SELECT t.*, b.prior_sales,
       CASE WHEN b.prior_sales = 0 THEN CASE WHEN t.sales > 0 THEN 'inf'::DOUBLE WHEN t.sales < 0 THEN '-inf'::DOUBLE END
            ELSE (t.sales - b.prior_sales) / b.prior_sales * 100 END AS yoy_pct
FROM totals t LEFT JOIN before b
  ON b.source = t.source AND b.brand = t.brand AND b.iso_week = t.iso_week AND b.iso_year = t.iso_year - 1
