SELECT capture_date, city, count(*) AS cards, avg(amount) AS average_price
FROM (SELECT DISTINCT * FROM complete_cards)
WHERE city IS NOT NULL AND epoch_us(received_at) - epoch_us(captured_at) <= 48 * 3600e6
GROUP BY capture_date, city
