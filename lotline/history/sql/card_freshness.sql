SELECT
  card_id, s.listing_id, probe_id, last_modified,
  floor((epoch_us(captured_at) - epoch_us(last_modified)) / 1e6)::BIGINT AS age_seconds
FROM sightings AS s
LEFT JOIN probe_facts AS p ON p.listing_id = s.listing_id AND p.status = 200 AND p.requested_at <= s.captured_at
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY requested_at DESC, probe_id DESC) = 1
