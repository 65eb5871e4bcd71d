WITH lives AS (
  SELECT
    l.base_type,
    (l.capture_date - e.capture_date)::INT AS days_listed,
    (SELECT max(capture_date) FROM card_facts) - l.capture_date > 28 AS has_ended,
    count(*) OVER (PARTITION BY l.base_type ORDER BY l.capture_date - e.capture_date DESC) AS at_risk
  FROM latest_cards AS l
  JOIN earliest_cards AS e USING (listing_id)
  WHERE l.base_type IS NOT NULL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY base_type ORDER BY days_listed) AS survival
FROM (SELECT base_type, days_listed, at_risk, count(*) AS ended FROM lives WHERE has_ended GROUP BY ALL)
