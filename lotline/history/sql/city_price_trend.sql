SELECT city, count(*) AS listings, exp(regr_intercept(y, x)) AS fitted_price, exp(30 * regr_slope(y, x)) AS growth_30d
FROM (
  SELECT city, capture_date - DATE '2024-01-01' AS x, ln(amount) AS y
  FROM earliest_cards
  WHERE city IS NOT NULL AND base_type = 'Casa' AND amount BETWEEN 10000 AND 20000000
)
GROUP BY city
HAVING listings >= 10 AND count(DISTINCT x) >= 2
