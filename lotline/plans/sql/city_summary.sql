SELECT
  city AS City, count(*) AS properties_sold, avg(amount) AS average_price,
  row_number() OVER (ORDER BY city)::INT AS position
FROM complete_cards
WHERE city IS NOT NULL
GROUP BY city
