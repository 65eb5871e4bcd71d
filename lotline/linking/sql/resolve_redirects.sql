WITH RECURSIVE states AS (
  SELECT listing_id, status, CASE WHEN status IN (301, 302) THEN target END AS target
  FROM probe_facts
  WHERE listing_id IS NOT NULL AND status IN (200, 301, 302, 404, 410)
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY requested_at DESC, probe_id DESC) = 1
),
walks AS (
  SELECT listing_id, target AS reached, [listing_id] AS visited FROM states WHERE target IS NOT NULL
  UNION ALL
  SELECT w.listing_id, s.target, list_append(w.visited, w.reached)
  FROM walks AS w
  JOIN states AS s ON s.listing_id = w.reached
  WHERE s.target IS NOT NULL AND NOT list_contains(w.visited, w.reached)
),
ends AS (
  SELECT w.listing_id, w.reached AS final_listing_id, len(w.visited)::INT AS hops, s.status AS final_status
  FROM walks AS w
  LEFT JOIN states AS s ON s.listing_id = w.reached
  WHERE s.target IS NULL
)
SELECT listing_id, final_listing_id, hops, final_status, hops IS NULL AS is_loop
FROM states
LEFT JOIN ends USING (listing_id)
WHERE target IS NOT NULL
