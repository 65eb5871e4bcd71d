-- DuckDB measures distance in bytes, so this holds for names that are ASCII once their accents are gone.
WITH unknown_cities AS (
  SELECT city, count(DISTINCT card_id) AS cards
  FROM complete_cards
  WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM search_areas)
  GROUP BY city
)
SELECT
  u.city, u.cards, a.city AS matched_city,
  levenshtein(lower(strip_accents(u.city)), lower(strip_accents(a.city)))::INT AS distance
FROM unknown_cities AS u
LEFT JOIN search_areas AS a ON levenshtein(lower(strip_accents(u.city)), lower(strip_accents(a.city))) <= 2
QUALIFY row_number() OVER (PARTITION BY u.city ORDER BY distance, a.city) = 1
