WITH marked AS (
  SELECT *, [title, price, broker_alt] IS DISTINCT FROM lag([title, price, broker_alt]) OVER life AS opens
  FROM sightings
  WINDOW life AS (PARTITION BY listing_id ORDER BY captured_at, card_id)
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY listing_id ORDER BY captured_at, card_id)::INT AS version FROM marked
)
SELECT
  listing_id, version, title, price, broker_alt,
  min(captured_at) AS valid_from,
  lead(min(captured_at)) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to,
  count(*) AS sightings
FROM numbered
GROUP BY listing_id, version, title, price, broker_alt
