SELECT card_id, probe_id, listing_id, status, coalesce(status IN (404, 410), false) AS is_broken
FROM sightings
JOIN probe_facts USING (listing_id)
WHERE epoch_us(requested_at) - epoch_us(captured_at) BETWEEN 0 AND 3600e6
