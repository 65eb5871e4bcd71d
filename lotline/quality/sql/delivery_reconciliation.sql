WITH arrived AS (
  SELECT crawl_id, 'cards' AS form FROM listing_cards
  UNION ALL SELECT crawl_id, 'pages' FROM result_pages
  UNION ALL SELECT crawl_id, 'records' FROM card_records
  UNION ALL SELECT crawl_id, 'csv' FROM csv_exports
)
SELECT
  crawl_id, search_id, delivers,
  string_agg(DISTINCT form, ',' ORDER BY form) AS delivered_as,
  count(form) AS delivered_rows,
  CASE
    WHEN delivers IS NULL THEN 'unlogged'
    WHEN delivered_rows = 0 THEN 'silent'
    WHEN bool_or(form <> delivers) THEN 'wrong_form'
    ELSE 'ok'
  END AS status
FROM crawls
FULL JOIN arrived USING (crawl_id)
GROUP BY crawl_id, search_id, delivers
