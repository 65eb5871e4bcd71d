WITH offers AS (
  SELECT
    listing_id, l.city, e.capture_date AS first_day, l.capture_date AS last_day,
    unnest(generate_series(e.capture_date, l.capture_date, INTERVAL 1 DAY))::DATE AS offer_date
  FROM latest_cards AS l
  JOIN earliest_cards AS e USING (listing_id)
  WHERE l.city IS NOT NULL
),
daily_prices AS (
  SELECT listing_id, capture_date, amount FROM sightings
  QUALIFY row_number() OVER (PARTITION BY listing_id, capture_date ORDER BY captured_at DESC, card_id DESC) = 1
)
SELECT
  city, offer_date, count(*) AS on_offer,
  count(*) FILTER (offer_date = first_day) AS entering,
  count(*) FILTER (offer_date = last_day) AS leaving,
  avg(amount) AS average_price
FROM offers AS o
ASOF JOIN daily_prices AS p ON o.listing_id = p.listing_id AND o.offer_date >= p.capture_date
GROUP BY city, offer_date
