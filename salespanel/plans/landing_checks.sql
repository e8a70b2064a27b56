-- Shared prefix of the reference SQL (DuckDB): file checks, current files and
-- long facts, written straight from the load rules. Tables are views named
-- sources, collector_runs, landed_files, monthly_lines, weekly_lines.
WITH all_lines AS (
  SELECT 'monthly' AS grain, file_id, brand, model, price, cells FROM monthly_lines
  UNION ALL
  SELECT 'weekly' AS grain, file_id, brand, model, price, cells FROM weekly_lines
),
line_stats AS (
  SELECT grain, file_id,
         count(*) AS n_lines,
         sum(len(cells)) AS n_cells,
         sum(len(list_filter(cells, lambda c: NOT (
               c IS NULL
               OR regexp_full_match(c, ' *')
               OR c IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
               OR regexp_full_match(c, ' *[+-]?[0-9]+(\.[0-9]+)? *'))))) AS n_bad_cells,
         count(*) FILTER (WHERE brand IS NULL) AS n_null_brand,
         count(*) FILTER (WHERE model IS NULL) AS n_null_model,
         min(len(cells)) AS min_cells,
         max(len(cells)) AS max_cells
  FROM all_lines GROUP BY grain, file_id
),
parsed AS (
  SELECT f.*,
         list_transform(period_header, lambda h:
           CASE
             WHEN grain = 'monthly' AND regexp_full_match(h, '[0-9]{4}(0[1-9]|1[0-2])')
               THEN try_cast(substr(h, 1, 4) || '-' || substr(h, 5, 2) || '-01' AS DATE)
             WHEN grain = 'weekly' AND regexp_full_match(h, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
               THEN try_cast(h AS DATE)
             WHEN grain = 'weekly' AND regexp_full_match(h, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
               THEN try_cast(replace(h, '/', '-') AS DATE)
             WHEN grain = 'weekly' AND regexp_full_match(h, '[0-9]{8}')
               THEN try_cast(substr(h, 1, 4) || '-' || substr(h, 5, 2) || '-' || substr(h, 7, 2) AS DATE)
           END) AS periods,
         coalesce(len(id_header) = 3 AND list_sort(list_transform(id_header, lambda h, i:
             CASE WHEN i = 1 AND starts_with(h, chr(65279)) THEN substr(h, 2) ELSE h END))
           = ['售价', '汽车品牌', '车型'], false) AS id_ok
  FROM landed_files f
),
checked AS (
  SELECT p.file_id, p.run_id, p.source, p.grain, p.file_name, p.id_header, p.period_header,
         p.collected_at, p.landed_at, p.periods,
         coalesce(s.n_lines, 0) AS n_lines,
         coalesce(s.n_cells, 0) AS n_cells,
         coalesce(s.n_bad_cells, 0) AS n_bad_cells,
         coalesce(s.n_null_brand, 0) AS n_null_brand,
         coalesce(s.n_null_model, 0) AS n_null_model,
         CASE
           WHEN coalesce(s.n_lines, 0) = 0 THEN 'no_lines'
           WHEN NOT p.id_ok THEN 'bad_id_header'
           WHEN len(p.periods) = 0
             OR len(list_filter(p.periods, lambda x: x IS NULL)) > 0
             OR len(list_distinct(p.periods)) <> len(p.periods) THEN 'bad_period_header'
           WHEN s.min_cells <> len(p.period_header) OR s.max_cells <> len(p.period_header) THEN 'ragged_line'
           WHEN s.n_bad_cells > 0 THEN 'bad_cell'
         END AS error
  FROM parsed p LEFT JOIN line_stats s ON s.file_id = p.file_id AND s.grain = p.grain
),
current_files AS (
  SELECT * FROM checked WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY collected_at DESC, landed_at DESC, file_id DESC) = 1
),
long_cells AS (
  SELECT c.source, c.grain, l.file_id, l.brand, l.model, l.price,
         c.periods[i] AS period, l.cells[i] AS cell
  FROM current_files c
  JOIN all_lines l ON l.file_id = c.file_id AND l.grain = c.grain,
  LATERAL (SELECT unnest(generate_series(1, len(l.cells))) AS i) g
),
long_facts AS (
  SELECT source, grain, file_id, period, brand, model, price,
         CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN CAST(trim(cell) AS DOUBLE)
              ELSE 0.0 END AS sales
  FROM long_cells
),
monthly_facts AS (
  SELECT source, file_id, period, brand, model, sales FROM long_facts WHERE grain = 'monthly'
),
weekly_facts AS (
  SELECT source, file_id, period, brand, model, price, CAST(weekofyear(period) AS INTEGER) AS iso_week, sales
  FROM long_facts WHERE grain = 'weekly'
),
brand_totals AS (
  SELECT source, brand, period, sum(sales) AS sales
  FROM monthly_facts WHERE brand IS NOT NULL GROUP BY ALL
),
line_sets AS (
  SELECT grain, file_id,
         list_sort(list(to_json({'b': brand, 'm': model, 'p': price, 'c': cells}))) AS line_set
  FROM all_lines GROUP BY grain, file_id
),
copies AS (
  SELECT f.file_id, f.source, f.landed_at,
         first_value(f.file_id) OVER g AS original_file_id,
         first_value(f.landed_at) OVER g AS original_landed_at
  FROM landed_files f JOIN line_sets l ON l.file_id = f.file_id AND l.grain = f.grain
  WINDOW g AS (PARTITION BY f.source, f.grain, f.id_header, f.period_header, l.line_set
               ORDER BY f.landed_at, f.file_id)
),
resent AS (SELECT * FROM copies WHERE file_id <> original_file_id),
history_files AS (
  SELECT * FROM checked
  WHERE error IS NULL AND grain = 'monthly' AND file_id NOT IN (SELECT file_id FROM resent)
),
history_facts AS (
  SELECT h.source, l.file_id, h.collected_at, h.landed_at, h.periods[i] AS period, l.brand, l.model, l.price,
         CASE WHEN regexp_full_match(l.cells[i], ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN CAST(trim(l.cells[i]) AS DOUBLE)
              ELSE 0.0 END AS sales
  FROM history_files h JOIN monthly_lines l ON l.file_id = h.file_id,
  LATERAL (SELECT unnest(generate_series(1, len(l.cells))) AS i) g
),
snapshot_pairs AS (
  SELECT file_id, source, collected_at,
         lag(file_id) OVER (PARTITION BY source ORDER BY collected_at, landed_at, file_id) AS prev_file_id
  FROM history_files
),
snapshot_sums AS (
  SELECT file_id, brand, model, price, period, sum(sales) AS sales FROM history_facts GROUP BY ALL
),
compared AS (
  SELECT p.source, p.file_id, p.prev_file_id, p.collected_at, c.brand, c.model, c.price, c.period,
         o.sales AS prev_sales, c.sales
  FROM snapshot_pairs p
  JOIN snapshot_sums c ON c.file_id = p.file_id
  JOIN snapshot_sums o ON o.file_id = p.prev_file_id AND o.brand IS NOT DISTINCT FROM c.brand
       AND o.model IS NOT DISTINCT FROM c.model AND o.price IS NOT DISTINCT FROM c.price AND o.period = c.period
)
