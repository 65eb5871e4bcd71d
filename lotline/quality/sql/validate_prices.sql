SELECT DISTINCT
  card_id, price, amount,
  CASE
    WHEN amount IS NOT NULL THEN 'ok' WHEN price IS NULL THEN 'absent' WHEN price = '' THEN 'empty' ELSE 'invalid'
  END AS status
FROM card_facts
