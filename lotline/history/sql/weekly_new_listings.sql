WITH arrivals AS (
  SELECT listing_id, city, date_trunc('week', capture_date)::DATE AS week_start
  FROM earliest_cards
  WHERE city IS NOT NULL
),
calendar AS (
  SELECT DISTINCT city, generate_series(min(week_start) OVER (), max(week_start) OVER (), INTERVAL 7 DAY) AS mondays
  FROM arrivals
),
counts AS (
  SELECT city, week_start, count(listing_id) AS new_listings
  FROM (SELECT city, unnest(mondays)::DATE AS week_start FROM calendar)
  LEFT JOIN arrivals USING (city, week_start)
  GROUP BY city, week_start
)
SELECT
  *,
  new_listings - lag(new_listings) OVER (PARTITION BY city ORDER BY week_start) AS weekly_change,
  avg(new_listings) OVER (PARTITION BY city ORDER BY week_start ROWS 3 PRECEDING) AS moving_average
FROM counts
