, named AS (SELECT DISTINCT brand, model FROM monthly_facts WHERE brand IS NOT NULL AND model IS NOT NULL),
chosen AS (
  SELECT brand, model, row_number() OVER (ORDER BY model) AS position FROM named
  WHERE brand = (SELECT min(brand) FROM (SELECT brand FROM named GROUP BY brand HAVING count(*) > 1))
  QUALIFY position <= 2
),
totals AS (
  SELECT f.source, f.brand, f.model, c.position, f.period, sum(f.sales) AS sales
  FROM monthly_facts f JOIN chosen c ON c.brand = f.brand AND c.model = f.model GROUP BY ALL
),
lagged AS (SELECT *, lag(sales, 12) OVER (PARTITION BY source, model ORDER BY period) AS prior FROM totals),
grown AS (
  SELECT *, CASE WHEN prior = 0 THEN CASE WHEN sales > 0 THEN 'inf'::DOUBLE WHEN sales < 0 THEN '-inf'::DOUBLE END
                 ELSE (sales - prior) / prior * 100 END AS yoy FROM lagged
)
SELECT source, brand, model, CAST(position AS INTEGER) AS position, period,
       round_even(sales * 10, 0) / 10 AS sales,
       CASE WHEN isinf(yoy) THEN yoy ELSE round_even(yoy * 10, 0) / 10 END AS yoy_pct
FROM grown
