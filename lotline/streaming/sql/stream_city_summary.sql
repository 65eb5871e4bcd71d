SELECT city AS City, count(*) AS properties_sold, avg(amount) AS average_price
FROM complete_cards
WHERE city IS NOT NULL
GROUP BY city
