SELECT
  city,
  count(*) FILTER (base_type = 'Casa') AS casa,
  count(*) FILTER (base_type = 'Apartamento') AS apartamento,
  count(*) FILTER (base_type = 'Apt/WalkUp') AS walkup,
  count(*) FILTER (base_type = 'MultiFamiliar') AS multifamiliar,
  count(*) FILTER (base_type = 'Solar') AS solar,
  count(*) FILTER (base_type = 'Finca') AS finca,
  count(*) FILTER (base_type = 'Comercial') AS comercial,
  count(*) - casa - apartamento - walkup - multifamiliar - solar - finca - comercial AS other_types,
  count(*) AS listings
FROM latest_cards
WHERE city IS NOT NULL
GROUP BY city
