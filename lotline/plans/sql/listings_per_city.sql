SELECT city AS City, count(*) AS properties_sold FROM complete_cards WHERE city IS NOT NULL GROUP BY city
