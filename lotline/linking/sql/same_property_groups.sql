WITH RECURSIVE homes AS (
  SELECT *, lower(trim(title, '{space}')) AS plain_title
  FROM latest_cards
  WHERE city IS NOT NULL AND base_type IS NOT NULL
),
links AS (
  SELECT a.listing_id AS member, b.listing_id AS linked
  FROM homes AS a
  JOIN homes AS b USING (neighborhood, city, base_type, rooms)
  WHERE (a.amount = b.amount AND a.amount >= 10000) OR (a.plain_title = b.plain_title AND length(a.plain_title) >= 20)
),
reach AS (
  SELECT listing_id, listing_id AS member FROM homes
  UNION
  SELECT listing_id, linked FROM reach JOIN links USING (member)
)
SELECT listing_id, min(member) AS property_id, count(*) AS group_size FROM reach GROUP BY listing_id
