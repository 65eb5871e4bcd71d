WITH cells AS (
  SELECT field, value, count(value) OVER (PARTITION BY field, value) AS equal_rows
  FROM listing_cards
  UNPIVOT INCLUDE NULLS (value FOR field IN (title, rooms, price, type_1, type_2, location, link, broker_alt))
)
SELECT
  field,
  count(equal_rows) FILTER (value IS NULL) AS nulls,
  count(*) FILTER (value = '') AS empties,
  count(*) FILTER (regexp_matches(value, '^[{space}]|[{space}]$')) AS padded,
  count(DISTINCT value) AS distinct_values,
  max(length(value))::INT AS max_chars,
  first(value ORDER BY equal_rows DESC, value) AS top_value,
  coalesce(max(equal_rows), 0) AS top_rows
FROM unnest(['title', 'rooms', 'price', 'type_1', 'type_2', 'location', 'link', 'broker_alt']) AS fields (field)
LEFT JOIN cells USING (field)
GROUP BY field
