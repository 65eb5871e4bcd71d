WITH matches AS (
  SELECT DISTINCT
    card_id,
    bedrooms = 0 AND bathrooms = 0 AS was_lost,
    regexp_extract(rooms, '(?i)(>=)?([0-9]+)[{space}]+cuartos', ['bound', 'digits']) AS bed,
    regexp_extract(rooms, '(?i)(>=)?([0-9]+)(\.5|[{space}]1/2)?[{space}]+baños', ['bound', 'digits', 'half']) AS bath
  FROM card_facts
)
SELECT
  card_id,
  CASE WHEN try_cast(bed.digits AS INT) <= 99 THEN try_cast(bed.digits AS INT) END AS bedrooms,
  CASE
    WHEN try_cast(bath.digits AS INT) <= 99 THEN try_cast(bath.digits AS DOUBLE) + if(bath.half <> '', 0.5, 0)
  END AS bathrooms,
  (bedrooms IS NOT NULL AND bed.bound = '>=') OR (bathrooms IS NOT NULL AND bath.bound = '>=') AS is_lower_bound,
  (bedrooms IS NOT NULL OR bathrooms IS NOT NULL) AND was_lost AS recovered
FROM matches
