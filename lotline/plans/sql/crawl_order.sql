SELECT
  card_id, crawl_id, page_no, slot, table_no,
  row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, slot, table_no, card_id) - 1 AS row_no,
  link
FROM (SELECT DISTINCT * FROM complete_cards)
