WITH shares AS (
  SELECT city, firm, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
  FROM latest_cards
  WHERE city IS NOT NULL AND firm IS NOT NULL
  GROUP BY city, firm
)
SELECT
  city, row_number() OVER (PARTITION BY city ORDER BY listings DESC, firm)::INT AS position,
  firm, listings, share, sum(share * share) OVER (PARTITION BY city) AS city_concentration
FROM shares
QUALIFY position <= 5
