WITH priced AS (
  SELECT title, amount / median(amount::DOUBLE) OVER (PARTITION BY city, base_type) AS relative_price
  FROM latest_cards
  WHERE city IS NOT NULL AND base_type IS NOT NULL AND amount >= 10000
)
SELECT word, count(*) AS listings, exp(avg(ln(relative_price))) AS premium
FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(title), '\p{L}+'))) AS word, relative_price FROM priced)
WHERE length(word) >= 3
GROUP BY word
HAVING listings >= 10
