SELECT
  crawl_id, listing_id, count(DISTINCT (page_no, slot, table_no)) AS positions,
  min(page_no) AS first_page, max(page_no) AS last_page, last_page = first_page + 1 AS slid
FROM sightings
GROUP BY crawl_id, listing_id
HAVING positions > 1
