WITH tidied AS (
  SELECT
    *,
    regexp_replace(Broker, '[{space}]*-[{space}]*.*\n?$', '', 'g') AS without_branch,
    regexp_replace(without_branch, '[{space}]*#\p{Nd}+', '', 'g') AS without_number,
    regexp_replace(without_number, '[{space}]*lic\.[{space}]*\p{Nd}+', '', 'g') AS without_license
  FROM raw_listings
)
SELECT
  card_id, Title, Rooms, Price, regexp_replace(Type, '^,[{space}]*', '') AS Type, Location, Link,
  trim(replace(without_license, 'ExampleSite', ''), '{space}') AS Broker,
  bedrooms AS Bedrooms, bathrooms AS Bathrooms, neighborhood AS Neighborhood,
  CASE WHEN contains(Location, ',') THEN coalesce(city, '') END AS City
FROM tidied
JOIN (SELECT DISTINCT card_id, bedrooms, bathrooms, neighborhood, city FROM card_facts) USING (card_id)
