SELECT
  city, base_type,
  count(*) FILTER (is_repo) AS repo_listings,
  count(*) FILTER (is_repo AND table_no = 1) AS hidden_repo,
  count(*) FILTER (NOT is_repo) AS other_listings,
  avg(amount) FILTER (is_repo) AS repo_average,
  avg(amount) FILTER (NOT is_repo) AS other_average,
  repo_average / other_average AS price_ratio
FROM (SELECT *, coalesce(trim(type_2, '{space}') = 'Repo', false) AS is_repo FROM latest_cards)
WHERE city IS NOT NULL AND base_type IS NOT NULL AND amount > 0
GROUP BY city, base_type
HAVING repo_listings > 0
