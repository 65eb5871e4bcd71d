SELECT city AS City, avg(amount) AS average_price FROM complete_cards WHERE city IS NOT NULL GROUP BY city
