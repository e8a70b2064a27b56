, catalogues AS (
  SELECT c.source, c.file_id, list(DISTINCT to_json({'b': l.brand, 'm': l.model})::VARCHAR) AS models,
         row_number() OVER (PARTITION BY c.source ORDER BY c.collected_at, c.landed_at, c.file_id) AS place
  FROM checked c JOIN all_lines l ON l.file_id = c.file_id AND l.grain = c.grain
  WHERE c.error IS NULL GROUP BY c.source, c.file_id, c.collected_at, c.landed_at
)
SELECT file_id, source, n_models, base_file_id, n_lost, lost_share, truncated FROM (
  WITH RECURSIVE walk AS (
    SELECT source, place, file_id, len(models) AS n_models, NULL::BIGINT AS base_file_id, NULL::BIGINT AS n_lost,
           NULL::DOUBLE AS lost_share, false AS truncated, file_id AS kept_id, models AS kept
    FROM catalogues WHERE place = 1
    UNION ALL
    SELECT source, place, file_id, len(models), kept_id, n_lost, n_lost / len(kept), n_lost / len(kept) > 0.3,
           CASE WHEN n_lost / len(kept) > 0.3 THEN kept_id ELSE file_id END,
           CASE WHEN n_lost / len(kept) > 0.3 THEN kept ELSE models END
    FROM (SELECT c.*, w.kept_id, w.kept, len(w.kept) - len(list_intersect(w.kept, c.models)) AS n_lost
          FROM walk w JOIN catalogues c ON c.source = w.source AND c.place = w.place + 1)
  )
  SELECT * FROM walk
)
