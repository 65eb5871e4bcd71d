SELECT listing_id, card_id, captured_at, title, price, location
FROM sightings
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY received_at, card_id) = 1
