, withdrawn AS (
  SELECT f.file_id
  FROM copies f JOIN copies c ON c.original_file_id = f.original_file_id
  JOIN current_files u ON u.file_id = c.file_id JOIN sources s ON s.source = u.source
),
remaining AS (
  SELECT * FROM checked WHERE error IS NULL AND file_id NOT IN (SELECT file_id FROM withdrawn)
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY collected_at DESC, landed_at DESC, file_id DESC) = 1
)
SELECT r.source, l.file_id, r.periods[i] AS period, l.brand, l.model,
       CASE WHEN regexp_full_match(l.cells[i], ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN CAST(trim(l.cells[i]) AS DOUBLE)
            ELSE 0.0 END AS sales
FROM remaining r JOIN all_lines l ON l.file_id = r.file_id AND l.grain = r.grain,
LATERAL (SELECT unnest(generate_series(1, len(l.cells))) AS i) g
