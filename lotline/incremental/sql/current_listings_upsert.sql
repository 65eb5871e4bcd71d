SELECT listing_id, card_id, title, city, amount, first_seen, last_seen, sightings
FROM latest_cards
JOIN (
  SELECT listing_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS sightings
  FROM sightings
  GROUP BY listing_id
) USING (listing_id)
