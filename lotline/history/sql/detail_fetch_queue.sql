WITH checks AS (
  SELECT listing_id, requested_at AS checked_at, if(status = 200, last_modified, NULL) AS last_modified
  FROM probe_facts
  WHERE status IN (200, 301, 302, 404, 410)
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY requested_at DESC, probe_id DESC) = 1
),
versions AS (
  SELECT listing_id, captured_at AS valid_from
  FROM sightings
  WINDOW life AS (PARTITION BY listing_id ORDER BY captured_at, card_id)
  QUALIFY [title, price, broker_alt] IS DISTINCT FROM lag([title, price, broker_alt]) OVER life
)
SELECT
  listing_id, link, if(checked_at IS NULL, 'unchecked', 'changed') AS reason, min(valid_from) AS due_since,
  checked_at, last_modified
FROM versions JOIN latest_cards USING (listing_id) LEFT JOIN checks USING (listing_id)
WHERE checked_at IS NULL OR valid_from > checked_at
GROUP BY listing_id, link, checked_at, last_modified
