, snapshot_figures AS (
  SELECT source, file_id, any_value(collected_at) AS collected_at, brand, model, price, period, sum(sales) AS sales
  FROM history_facts GROUP BY source, file_id, brand, model, price, period
),
settled AS (
  SELECT f.source, c.collected_at, f.brand, f.model, f.price, f.period, sum(f.sales) AS sales
  FROM long_facts f JOIN current_files c ON c.file_id = f.file_id AND c.grain = f.grain
  WHERE f.grain = 'monthly' GROUP BY ALL
),
factors AS (
  SELECT s.source, datediff('month', s.period, s.collected_at) AS age,
         CASE WHEN sum(s.sales) <> 0 THEN sum(c.sales) / sum(s.sales) END AS factor
  FROM snapshot_figures s
  JOIN settled c ON c.source = s.source AND c.period = s.period AND c.brand IS NOT DISTINCT FROM s.brand
   AND c.model IS NOT DISTINCT FROM s.model AND c.price IS NOT DISTINCT FROM s.price
  WHERE datediff('month', c.period, c.collected_at) > datediff('month', s.period, s.collected_at)
  GROUP BY ALL
),
aged AS (
  SELECT t.*, CAST(datediff('month', t.period, c.collected_at) AS INTEGER) AS age
  FROM brand_totals t JOIN current_files c ON c.source = t.source AND c.grain = 'monthly'
)
SELECT a.source, a.brand, a.period, a.sales, a.age, f.factor, a.sales * f.factor AS estimate
FROM aged a LEFT JOIN factors f ON f.source = a.source AND f.age = a.age
