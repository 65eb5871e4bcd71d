WITH final_runs AS (
  SELECT listing_id, requested_at
  FROM probe_facts
  WHERE status IN (200, 301, 302, 404, 410)
  QUALIFY bool_and(status IN (404, 410)) OVER (PARTITION BY listing_id ORDER BY requested_at DESC, probe_id DESC)
)
SELECT listing_id, dead_since, count(*) AS cards_after, max(captured_at) AS last_shown
FROM sightings
JOIN (SELECT listing_id, min(requested_at) AS dead_since FROM final_runs GROUP BY listing_id) USING (listing_id)
WHERE captured_at > dead_since
GROUP BY listing_id, dead_since
