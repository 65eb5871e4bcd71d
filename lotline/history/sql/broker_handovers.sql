WITH moves AS (
  SELECT listing_id, lag(firm) OVER life AS from_firm, firm AS to_firm, amount < lag(amount) OVER life AS is_cut
  FROM sightings
  WHERE firm IS NOT NULL
  WINDOW life AS (PARTITION BY listing_id ORDER BY captured_at, card_id)
)
SELECT
  from_firm, to_firm, count(*) AS handovers, count(DISTINCT listing_id) AS listings,
  count(*) FILTER (is_cut) AS with_price_cut
FROM moves
WHERE from_firm <> to_firm
GROUP BY from_firm, to_firm
