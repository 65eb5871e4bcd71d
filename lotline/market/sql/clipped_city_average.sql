WITH RECURSIVE passes AS (
  SELECT city, count(*) AS listings, 0 AS rounds, list(amount::DOUBLE) AS amounts
  FROM latest_cards
  WHERE city IS NOT NULL AND amount > 0
  GROUP BY city
  UNION ALL
  SELECT city, listings, rounds + 1, [a FOR a IN amounts IF abs(ln(a) - mean) <= 3 * deviation + 1e-9] AS remaining
  FROM (
    SELECT *, list_avg([ln(a) FOR a IN amounts]) AS mean, list_stddev_pop([ln(a) FOR a IN amounts]) AS deviation
    FROM passes
  )
  WHERE len(remaining) < len(amounts)
)
SELECT city, listings, len(amounts) AS kept, rounds, list_avg(amounts) AS average_price
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY city)
